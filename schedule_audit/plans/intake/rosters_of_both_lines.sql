SELECT 'property' AS line, member_id, as_of, contract_no FROM property_roster
UNION ALL
SELECT 'auto', member_id, as_of, contract_no FROM auto_roster
