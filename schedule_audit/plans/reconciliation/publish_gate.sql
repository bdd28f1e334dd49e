WITH counts AS (
    SELECT 'property' AS line, as_of,
        (SELECT count(*) FROM {{members_without_buildings}} m WHERE m.as_of = run.as_of)
            AS missing_rows,
        (SELECT count(*) FROM {{buildings_without_coverage}} u WHERE u.as_of = run.as_of)
            AS uncovered_rows
    FROM (SELECT DISTINCT as_of FROM building_rows) run
    UNION ALL
    SELECT 'auto', as_of,
        (SELECT count(*) FROM {{members_without_vehicles}} m WHERE m.as_of = run.as_of),
        (SELECT count(*) FROM {{vehicles_without_coverage}} u WHERE u.as_of = run.as_of)
    FROM (SELECT DISTINCT as_of FROM vehicle_rows) run
)
SELECT *, missing_rows > 0 AND uncovered_rows > 0 AS blocked,
    missing_rows > 0 OR uncovered_rows > 0 AS blocked_strict
FROM counts
