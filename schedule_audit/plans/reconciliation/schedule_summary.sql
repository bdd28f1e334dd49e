SELECT as_of, sum(total_count)::BIGINT AS total_count,
    sum(COLUMNS('_value$|_ft$'))::DECIMAL(28, 2), sum(vehicle_count)::BIGINT AS vehicle_count
FROM {{download_totals}}
GROUP BY as_of
