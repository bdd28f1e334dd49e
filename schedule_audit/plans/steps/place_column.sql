SELECT * EXCLUDE (address_id), address_id FROM {{cleaned_buildings}}
