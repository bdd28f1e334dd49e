SELECT row_id, as_of, worth::DECIMAL(20, 2) AS insurable_value, area::DECIMAL(19, 2) AS sq_ft
FROM {{valued_buildings}}
