SELECT as_of, member_id,
    if(EXISTS (FROM property_roster r WHERE r.as_of = b.as_of AND r.member_id = b.member_id),
        'covered', 'uncovered') AS status,
    count(*) AS buildings, sum(worth)::DECIMAL(28, 2) AS insurable_value
FROM {{valued_buildings}} b
GROUP BY as_of, member_id
UNION ALL
SELECT DISTINCT as_of, member_id, 'missing', 0, 0 FROM {{members_without_buildings}}
