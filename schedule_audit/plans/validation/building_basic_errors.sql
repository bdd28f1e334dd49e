SELECT row_id, rule_no, as_of, member_id, error_type,
    CASE rule_no WHEN 2 THEN year_built WHEN 4 THEN protection_class END AS bad_value
FROM {{building_failures}}
WHERE rule_no IN (1, 2, 4)
