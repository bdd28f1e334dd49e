WITH runs AS (
    SELECT as_of, lag(as_of) OVER in_order AS previous_run, lead(as_of) OVER in_order AS next_run
    FROM (SELECT DISTINCT as_of FROM vehicle_rows)
    WINDOW in_order AS (ORDER BY as_of)
), records AS (
    SELECT as_of, previous_run, next_run, vehicle_id, member_id,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (row_id, as_of, previous_run, next_run)))) AS record
    FROM {{cleaned_vehicles}} JOIN runs USING (as_of)
    WHERE vehicle_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY as_of, vehicle_id)
)
SELECT coalesce(later.as_of, earlier.next_run) AS as_of,
    coalesce(later.vehicle_id, earlier.vehicle_id) AS vehicle_id,
    CASE WHEN earlier.record IS NULL THEN 'added' WHEN later.record IS NULL THEN 'removed'
        ELSE 'changed' END AS change_type,
    if(later.record IS NULL, earlier.member_id, later.member_id) AS member_id,
    if(change_type = 'changed', [
        field FOR field IN json_keys(later.record)
        IF (later.record ->> field) IS DISTINCT FROM (earlier.record ->> field)
    ], []) AS changed_columns
FROM (FROM records WHERE previous_run IS NOT NULL) later
FULL JOIN (FROM records WHERE next_run IS NOT NULL) earlier
    ON earlier.next_run = later.as_of AND earlier.vehicle_id = later.vehicle_id
WHERE later.record::VARCHAR IS DISTINCT FROM earlier.record::VARCHAR
