SELECT *, 0 AS original_id, '999999' AS previous_crn, '1/1/1900' AS schedule_date,
    'None' AS campus_type
FROM {{cleaned_buildings}}
