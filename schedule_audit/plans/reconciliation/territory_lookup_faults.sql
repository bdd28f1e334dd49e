WITH members AS (
    SELECT as_of, member_id, count(*) AS buildings, sum(worth)::DECIMAL(28, 2) AS insurable_value
    FROM {{valued_buildings}} GROUP BY ALL
), counted AS (
    SELECT *,
        (SELECT count(*) FROM territory t WHERE t.member_id = m.member_id) AS lookup_rows,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM territory) t WHERE t.member_id = m.member_id)
            AS variants
    FROM members m
)
SELECT as_of, member_id,
    CASE variants WHEN 0 THEN 'missing' WHEN 1 THEN 'repeated' ELSE 'conflicting' END AS fault,
    lookup_rows, variants, buildings, insurable_value
FROM counted
WHERE lookup_rows <> 1
