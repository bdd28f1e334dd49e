WITH hours AS (
    SELECT b.as_of, download_id, worth,
        date_trunc('hour', make_timestamp(epoch_us(landed_at))) AS window_start
    FROM {{valued_buildings}} b JOIN building_rows USING (row_id)
)
SELECT as_of, window_start, count(*) AS row_count, count(DISTINCT download_id) AS downloads,
    sum(worth)::DECIMAL(28, 2) AS insurable_value, window_start::DATE > as_of AS late
FROM hours
GROUP BY as_of, window_start
