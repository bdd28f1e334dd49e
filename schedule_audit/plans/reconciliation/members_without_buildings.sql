SELECT DISTINCT as_of, member_id, contract_no, 'In Force but not in Download' AS error_type
FROM property_roster ANTI JOIN {{cleaned_buildings}} USING (as_of, member_id)
WHERE as_of IN (SELECT as_of FROM building_rows)
