WITH feed AS (
    SELECT * REPLACE ([nullif(alarm, '') FOR alarm IN alarms] AS alarms)
    FROM {{building_feed}}
    WHERE asof_date = (
        SELECT strftime(max(as_of), '%m/%d/%Y')
        FROM {{publish_gate}} WHERE line = 'property' AND NOT blocked
    )
)
SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM feed
