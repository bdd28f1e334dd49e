WITH s AS {{download_totals}},
c AS (FROM {{control_totals}} WHERE as_of IN (SELECT as_of FROM s)),
differences AS (
    SELECT as_of, download_id, page_id,
        coalesce(s.total_count, 0) - c.total_count AS total_count,
        coalesce(s.total_bldg_value, 0) - c.total_bldg_value AS total_bldg_value,
        coalesce(s.total_content_value, 0) - c.total_content_value AS total_content_value,
        coalesce(s.total_li_value, 0) - c.total_li_value AS total_li_value,
        coalesce(s.total_insurable_value, 0) - c.total_insurable_value AS total_insurable_value,
        coalesce(s.total_sq_ft, 0) - c.total_sq_ft AS total_sq_ft,
        coalesce(s.vehicle_count, 0) - c.vehicle_count AS vehicle_count
    FROM s FULL JOIN c USING (as_of, download_id)
)
SELECT as_of, download_id,
    CASE WHEN page_id IS NULL THEN 'no_page'
        WHEN list_min(metrics) <> 0 OR list_max(metrics) <> 0 THEN 'differs'
        WHEN list_count(metrics) < 7 THEN 'incomplete'
        ELSE 'agrees' END AS status,
    total_count, COLUMNS('_value$|_ft$')::DECIMAL(28, 2), vehicle_count
FROM (SELECT *, list_value(*COLUMNS('^total_|_count$')) AS metrics FROM differences)
