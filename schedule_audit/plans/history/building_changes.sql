WITH records AS (
    SELECT as_of, next_run, run_no, asset_id, member_id,
        to_json(struct_pack(
            *COLUMNS(* EXCLUDE (row_id, as_of, worth, area, run_no, previous_run, next_run))
        )) AS record
    FROM {{asset_timeline}}
)
SELECT coalesce(later.as_of, earlier.next_run) AS as_of,
    coalesce(later.asset_id, earlier.asset_id) AS asset_id,
    CASE WHEN earlier.record IS NULL THEN 'added' WHEN later.record IS NULL THEN 'removed'
        ELSE 'changed' END AS change_type,
    if(later.record IS NULL, earlier.member_id, later.member_id) AS member_id,
    if(change_type = 'changed', [
        field FOR field IN json_keys(later.record)
        IF (later.record ->> field) IS DISTINCT FROM (earlier.record ->> field)
    ], []) AS changed_columns
FROM (FROM records WHERE run_no > 1) later
FULL JOIN (FROM records WHERE next_run IS NOT NULL) earlier
    ON earlier.next_run = later.as_of AND earlier.asset_id = later.asset_id
WHERE later.record::VARCHAR IS DISTINCT FROM earlier.record::VARCHAR
