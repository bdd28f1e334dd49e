WITH members AS (
    SELECT line, as_of, member_id, count(*) AS asset_rows
    FROM {{assets_of_both_lines}} GROUP BY ALL
), runs AS (
    SELECT line, as_of, row_number() OVER (PARTITION BY line ORDER BY as_of DESC) AS runs_back
    FROM members GROUP BY line, as_of
), in_force AS (
    SELECT DISTINCT line, as_of, member_id FROM {{rosters_of_both_lines}}
), gaps AS (
    SELECT *, 'uncovered' AS gap FROM members ANTI JOIN in_force USING (line, as_of, member_id)
    UNION ALL
    SELECT *, 0, 'missing' FROM in_force ANTI JOIN members USING (line, as_of, member_id)
), islands AS (
    SELECT *,
        runs_back + row_number() OVER (PARTITION BY line, member_id, gap ORDER BY as_of) AS island
    FROM gaps JOIN runs USING (line, as_of)
    WHERE member_id <> ''
)
SELECT line, member_id, min(as_of) AS first_as_of, max(as_of) AS last_as_of, gap,
    count(*)::INT AS run_count, max(asset_rows) AS peak_rows, min(runs_back) = 1 AS still_open
FROM islands
GROUP BY line, member_id, gap, island
