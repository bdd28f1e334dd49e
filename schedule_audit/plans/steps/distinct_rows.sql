SELECT DISTINCT line, as_of, member_id, contract_no FROM {{rosters_of_both_lines}}
