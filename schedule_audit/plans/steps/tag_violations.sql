SELECT line, row_id, as_of, rule_no, error_type FROM {{failures_of_both_lines}}
