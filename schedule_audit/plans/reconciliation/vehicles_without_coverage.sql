SELECT DISTINCT * EXCLUDE (row_id), 'In Download but not In Force' AS error_type
FROM {{cleaned_vehicles}} ANTI JOIN auto_roster USING (as_of, member_id)
