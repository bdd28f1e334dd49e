SELECT row_id, rule_no, as_of, member_id, error_type,
    CASE rule_no WHEN 1 THEN description ELSE vehicle_type END AS bad_value
FROM {{vehicle_errors}}
WHERE rule_no IN (1, 4)
