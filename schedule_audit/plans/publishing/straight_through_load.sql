WITH assets AS (
    SELECT 'property' AS line, row_id, v.as_of, v.member_id, download_id, worth
    FROM {{valued_buildings}} v JOIN building_rows USING (row_id)
    UNION ALL
    SELECT 'auto', row_id, v.as_of, v.member_id, download_id, coalesce(v.purchase_price, 0)
    FROM {{cleaned_vehicles}} v JOIN vehicle_rows USING (row_id)
), checked AS (
    SELECT a.*,
        EXISTS (FROM {{rosters_of_both_lines}} r
            WHERE r.line = a.line AND r.as_of = a.as_of AND r.member_id = a.member_id) AS covered,
        coalesce(if(a.line = 'auto', vehicle_count = 0,
            total_count = 0 AND total_bldg_value = 0 AND total_content_value = 0
            AND total_li_value = 0 AND total_insurable_value = 0 AND total_sq_ft = 0), false) AS agrees,
        EXISTS (FROM {{failures_of_both_lines}} f
            WHERE f.line = a.line AND f.row_id = a.row_id) AS fails
    FROM assets a JOIN {{download_variance}} d USING (as_of, download_id)
), schedules AS (
    SELECT line, member_id, as_of, count(*) AS size, sum(worth) AS worth,
        CASE WHEN NOT bool_and(covered) THEN 'uncovered' WHEN NOT bool_and(agrees) THEN 'totals'
            WHEN bool_or(fails) THEN 'errors' ELSE 'loaded' END AS outcome
    FROM checked GROUP BY line, member_id, as_of
)
SELECT line, member_id, max(as_of) AS latest_as_of, arg_max(outcome, as_of) AS verdict,
    max(as_of) FILTER (outcome = 'loaded') AS loaded_as_of,
    coalesce(arg_max(size, as_of) FILTER (outcome = 'loaded'), 0) AS loaded_rows,
    coalesce(arg_max(worth, as_of) FILTER (outcome = 'loaded'), 0)::DECIMAL(28, 2) AS loaded_value
FROM schedules GROUP BY line, member_id
