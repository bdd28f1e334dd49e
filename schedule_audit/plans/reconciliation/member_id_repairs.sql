-- DuckDB counts edits in bytes, so the suggestion holds for ASCII ids.
WITH uncovered AS (
    SELECT line, as_of, member_id, count(*) AS asset_rows,
        ltrim(regexp_replace(translate(member_id, 'Oo', '00'), '\D', '', 'g'), '0') AS loose
    FROM {{assets_of_both_lines}} ANTI JOIN {{rosters_of_both_lines}} USING (line, as_of, member_id)
    WHERE member_id <> ''
    GROUP BY ALL
), in_force AS (
    SELECT DISTINCT line, as_of, member_id AS candidate,
        ltrim(regexp_replace(translate(member_id, 'Oo', '00'), '\D', '', 'g'), '0') AS loose
    FROM {{rosters_of_both_lines}}
    WHERE loose <> ''
)
SELECT line, as_of, member_id, asset_rows, count(candidate) AS candidates,
    first(candidate ORDER BY levenshtein(member_id, candidate), candidate) AS suggested_id
FROM uncovered LEFT JOIN in_force USING (line, as_of, loose)
GROUP BY ALL
