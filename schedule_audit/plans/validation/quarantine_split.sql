WITH checked AS (
    SELECT row_id, as_of, coalesce(failed_rules, []) AS failed_rules,
        EXISTS (FROM property_roster r WHERE r.as_of = b.as_of AND r.member_id = b.member_id)
            AS covered
    FROM {{cleaned_buildings}} b
    LEFT JOIN (
        SELECT row_id, list(rule_no ORDER BY rule_no) AS failed_rules
        FROM {{building_failures}} GROUP BY row_id
    ) USING (row_id)
)
SELECT row_id, as_of, if(covered AND failed_rules = [], 'accepted', 'quarantine') AS destination,
    failed_rules, covered
FROM checked
