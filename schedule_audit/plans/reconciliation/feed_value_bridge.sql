WITH matched AS (
    SELECT as_of, worth, (SELECT count(*) FROM territory t WHERE t.member_id = b.member_id) AS k
    FROM {{valued_buildings}} b
)
SELECT as_of, count(*) AS audited_rows, count(*) FILTER (k = 0) AS dropped_rows,
    sum(if(k > 0, k - 1, 0))::BIGINT AS extra_rows, sum(k)::BIGINT AS published_rows,
    sum(worth)::DECIMAL(28, 2) AS audited_value,
    sum(if(k = 0, worth, 0))::DECIMAL(28, 2) AS dropped_value,
    sum(if(k > 0, (k - 1) * worth, 0))::DECIMAL(28, 2) AS extra_value,
    sum(k * worth)::DECIMAL(28, 2) AS published_value
FROM matched
GROUP BY as_of
