SELECT * RENAME (entry_alarm AS alarms)
FROM (
    SELECT * EXCLUDE (manual_fire_alarm, auto_fire_alarm, sprinkler)
        REPLACE ([entry_alarm, manual_fire_alarm, auto_fire_alarm, sprinkler] AS entry_alarm)
    FROM {{building_failures}}
)
