SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*))
FROM {{vehicle_feed}}
WHERE asof_date = (
    SELECT strftime(max(as_of), '%m/%d/%Y')
    FROM {{publish_gate}} WHERE line = 'auto' AND NOT blocked
)
