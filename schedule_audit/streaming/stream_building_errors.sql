SELECT row_id, rule_no, as_of, member_id, error_type FROM {{building_failures}} WHERE rule_no <= 14
