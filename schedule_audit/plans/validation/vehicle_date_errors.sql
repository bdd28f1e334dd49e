SELECT row_id, rule_no, as_of, member_id, error_type, model_year, acquired_on
FROM {{vehicle_errors}}
WHERE rule_no IN (2, 3)
