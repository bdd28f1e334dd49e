WITH b AS {{buildings_by_territory}},
levels AS (
    SELECT as_of, 'county' AS level, wind_territory, county, member_id, worth, area FROM b
    UNION ALL SELECT as_of, 'territory', wind_territory, NULL, member_id, worth, area FROM b
    UNION ALL SELECT as_of, 'run', NULL, NULL, member_id, worth, area FROM b
), totals AS (
    SELECT as_of, level, wind_territory, county, count(*) AS buildings,
        count(DISTINCT member_id) AS members, sum(worth)::DECIMAL(28, 2) AS insurable_value,
        sum(area)::DECIMAL(28, 2) AS sq_ft
    FROM levels GROUP BY ALL
)
SELECT *, insurable_value::DOUBLE
    / nullif(sum(insurable_value) OVER (PARTITION BY as_of, level), 0)::DOUBLE AS value_share
FROM totals
