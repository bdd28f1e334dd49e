SELECT *
FROM {{valued_buildings}}
LEFT JOIN (
    SELECT DISTINCT ON (member_id) * FROM territory
    ORDER BY member_id, wind_territory NULLS LAST, county NULLS LAST
) USING (member_id)
