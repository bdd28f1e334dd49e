WITH timeline AS {{asset_timeline}},
islands AS (
    SELECT t.*, rule_no,
        run_no - row_number() OVER (PARTITION BY t.asset_id, rule_no ORDER BY run_no) AS island
    FROM timeline t JOIN {{building_failures}} USING (row_id)
    WHERE rule_no <= 14
), spells AS (
    SELECT asset_id, rule_no, min(as_of) AS first_as_of, max(as_of) AS last_as_of,
        count(*)::INT AS run_count
    FROM islands GROUP BY asset_id, rule_no, island
)
SELECT s.*,
    CASE WHEN ending.next_run IS NULL THEN 'open' WHEN following.row_id IS NOT NULL THEN 'fixed'
        ELSE 'gone' END AS outcome,
    ending.member_id
FROM spells s
JOIN timeline ending ON ending.asset_id = s.asset_id AND ending.as_of = s.last_as_of
LEFT JOIN timeline following
    ON following.asset_id = s.asset_id AND following.as_of = ending.next_run
