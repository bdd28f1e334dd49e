WITH records AS (
    SELECT row_id, as_of, member_id, asset_id,
        struct_pack(*COLUMNS(* EXCLUDE (row_id))) AS record
    FROM {{cleaned_buildings}}
)
SELECT row_id, as_of, member_id, asset_id, 'Property-Asset ID Duplicate' AS error_type,
    row_number() OVER same_id AS occurrence,
    first(row_id) OVER same_id AS first_row_id,
    record IS NOT DISTINCT FROM first(record) OVER same_id AS same_record
FROM records
WHERE asset_id IS NOT NULL
WINDOW same_id AS (PARTITION BY as_of, asset_id ORDER BY row_id)
QUALIFY occurrence > 1
UNION ALL
SELECT row_id, as_of, member_id, asset_id, 'Property-Asset ID Duplicate', NULL, NULL, NULL
FROM records
WHERE asset_id IS NULL
