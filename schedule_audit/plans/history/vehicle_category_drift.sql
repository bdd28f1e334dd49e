WITH runs AS (
    SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS previous_run
    FROM (SELECT DISTINCT as_of FROM vehicle_rows)
), seen AS (
    SELECT as_of, column_name, trim(category, ' ') AS category, count(*) AS row_count
    FROM (UNPIVOT vehicle_rows ON description, vehicle_type INTO NAME column_name VALUE category)
    GROUP BY ALL
), seen_before AS (
    SELECT runs.as_of, seen.* EXCLUDE (as_of) FROM runs JOIN seen ON seen.as_of = previous_run
), first_seen AS (
    SELECT column_name, category, min(as_of) AS first_run FROM seen GROUP BY ALL
)
SELECT as_of, column_name, category, if(as_of = first_run, 'new', 'returned') AS drift, row_count
FROM seen JOIN first_seen USING (column_name, category)
ANTI JOIN seen_before USING (as_of, column_name, category)
WHERE as_of > (SELECT min(as_of) FROM runs)
UNION ALL
SELECT as_of, column_name, category, 'gone', row_count
FROM seen_before ANTI JOIN seen USING (as_of, column_name, category)
