SELECT row_id, rule_no, as_of, member_id, error_type,
    [
        field.key
        FOR field IN map_entries(CASE rule_no
            WHEN 3 THEN MAP {
                'entry_alarm': entry_alarm, 'manual_fire_alarm': manual_fire_alarm,
                'auto_fire_alarm': auto_fire_alarm, 'sprinkler': sprinkler}
            WHEN 5 THEN MAP {'iso_class': iso_class}
            ELSE MAP {
                'wall_type': wall_type, 'heating': heating, 'cooling': cooling,
                'roof_material': roof_material, 'roof_pitch': roof_pitch}
        END)
        IF field.value IS NULL
    ] AS missing_fields
FROM {{building_failures}}
WHERE rule_no IN (3, 5, 6)
