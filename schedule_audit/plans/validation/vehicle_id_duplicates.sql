WITH records AS (
    SELECT row_id, as_of, member_id, vehicle_id,
        struct_pack(*COLUMNS(* EXCLUDE (row_id))) AS record
    FROM {{cleaned_vehicles}}
)
SELECT row_id, as_of, member_id, vehicle_id, 'Vehicle-Vehicle ID Duplicate' AS error_type,
    row_number() OVER same_id AS occurrence,
    first(row_id) OVER same_id AS first_row_id,
    record IS NOT DISTINCT FROM first(record) OVER same_id AS same_record
FROM records
WINDOW same_id AS (PARTITION BY as_of, vehicle_id ORDER BY row_id)
QUALIFY occurrence > 1
