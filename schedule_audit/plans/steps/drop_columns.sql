SELECT * EXCLUDE (region_code, roof_age) FROM {{cleaned_buildings}}
