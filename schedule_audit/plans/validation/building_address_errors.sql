SELECT row_id, rule_no, as_of, member_id, error_type,
    CASE rule_no WHEN 7 THEN address1 WHEN 8 THEN city WHEN 9 THEN state ELSE zip END AS bad_value
FROM {{building_failures}}
WHERE rule_no BETWEEN 7 AND 10
