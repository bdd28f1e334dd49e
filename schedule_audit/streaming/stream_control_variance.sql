SELECT as_of, download_id, coalesce(counted, 0) AS computed_count, vehicle_count AS control_count,
    computed_count - control_count AS variance,
    CASE WHEN page_id IS NULL THEN 'awaiting_page' WHEN counted IS NULL THEN 'awaiting_rows'
        ELSE 'paired' END AS status
FROM (SELECT as_of, download_id, count(vehicle_id) AS counted FROM vehicle_rows GROUP BY ALL)
FULL JOIN {{control_totals}} USING (as_of, download_id)
