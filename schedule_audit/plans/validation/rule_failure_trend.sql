WITH checks AS (
    SELECT line, as_of, unnest(generate_series(1, if(line = 'property', 15, 5)))::INT AS rule_no,
        checked_rows
    FROM (SELECT line, as_of, count(*) AS checked_rows FROM {{assets_of_both_lines}} GROUP BY ALL)
), counts AS (
    SELECT line, as_of, rule_no, checked_rows,
        count(row_id) AS failed_rows, count(DISTINCT member_id) AS failed_members
    FROM checks LEFT JOIN {{failures_of_both_lines}} USING (line, as_of, rule_no)
    GROUP BY ALL
)
SELECT *, failed_rows / checked_rows AS failure_rate,
    failed_rows - lag(failed_rows) OVER (PARTITION BY line, rule_no ORDER BY as_of)
        AS change_in_failed
FROM counts
