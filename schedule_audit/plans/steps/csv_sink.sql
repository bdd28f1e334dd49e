SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM {{vehicle_feed}}
