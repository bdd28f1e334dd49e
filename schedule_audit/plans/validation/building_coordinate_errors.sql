SELECT row_id, rule_no, as_of, member_id, error_type,
    CASE WHEN rule_no <= 12 THEN latitude ELSE longitude END AS bad_value
FROM {{building_failures}}
WHERE rule_no BETWEEN 11 AND 14
