SELECT as_of,
    (s.total_count - c.total_count)::BIGINT AS total_count,
    (s.total_bldg_value - c.total_bldg_value)::DECIMAL(28, 2) AS total_bldg_value,
    (s.total_content_value - c.total_content_value)::DECIMAL(28, 2) AS total_content_value,
    (s.total_li_value - c.total_li_value)::DECIMAL(28, 2) AS total_li_value,
    (s.total_insurable_value - c.total_insurable_value)::DECIMAL(28, 2) AS total_insurable_value,
    (s.total_sq_ft - c.total_sq_ft)::DECIMAL(28, 2) AS total_sq_ft,
    (s.vehicle_count - c.vehicle_count)::BIGINT AS vehicle_count
FROM {{schedule_summary}} s
JOIN (SELECT as_of, sum(COLUMNS('^total_|_count$')) FROM {{control_totals}} GROUP BY as_of) c
    USING (as_of)
