WITH b AS (
    SELECT as_of, COLUMNS(* EXCLUDE (row_id, as_of, download_id, landed_at))::VARCHAR
    FROM building_rows
), v AS (
    SELECT as_of, COLUMNS(* EXCLUDE (row_id, as_of, download_id, landed_at))::VARCHAR
    FROM vehicle_rows
), cells AS (
    SELECT 'property' AS line, *
    FROM b UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (as_of))))
    UNION ALL
    SELECT 'auto', *
    FROM v UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (as_of))))
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY line, as_of, column_name, cell) AS copies FROM cells
)
SELECT line, as_of, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, max(copies) AS top_count,
    (max(length(cell)) FILTER (column_name NOT IN (
        'year_built', 'protection_class', 'building_value', 'contents_value',
        'land_improvement_value', 'sqft_above', 'sqft_below', 'model_year', 'purchase_price'
    )))::INT AS max_length
FROM counted
GROUP BY line, as_of, column_name
