SELECT as_of, wind_territory,
    (row_number() OVER (
        PARTITION BY as_of, wind_territory ORDER BY sum(worth) DESC, member_id, site_id
    ))::INT AS site_rank,
    member_id, site_id, count(*) AS buildings, sum(worth)::DECIMAL(28, 2) AS insurable_value
FROM {{buildings_by_territory}}
WHERE member_id <> '' AND site_id <> ''
GROUP BY as_of, wind_territory, member_id, site_id
QUALIFY site_rank <= 10
