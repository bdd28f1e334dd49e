SELECT * RENAME (group_id AS expr1, contract_id AS expr2, contract_name AS expr3)
FROM {{cleaned_buildings}}
