WITH amounts AS (
    SELECT as_of, run_no, asset_id, member_id, column_name, amount
    FROM (
        UNPIVOT {{asset_timeline}} ON building_value, contents_value, land_improvement_value
        INTO NAME column_name VALUE amount
    )
    WHERE amount > 0
)
SELECT later.as_of, asset_id, later.member_id, column_name,
    earlier.amount AS old_value, later.amount AS new_value, digits::INTEGER AS digits
FROM amounts earlier JOIN amounts later USING (asset_id, column_name), range(-18, 19) shifts(digits)
WHERE later.run_no = earlier.run_no + 1 AND digits <> 0
    AND later.amount::DOUBLE / earlier.amount::DOUBLE / pow(10, digits) BETWEEN 0.85 AND 1.15
