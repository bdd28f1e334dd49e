SELECT strftime(as_of, '%m/%d/%Y') AS asof_date,
    member_id, site_id, building_id, asset_id, building_name, inspected_on, scope, year_built,
    [entry_alarm, manual_fire_alarm, auto_fire_alarm, sprinkler] AS alarms,
    protection_class, iso_class, wall_type, heating, cooling, roof_material, roof_pitch,
    address1, city, state, zip, latitude, longitude,
    building_value, contents_value, land_improvement_value, sqft_above, sqft_below,
    group_id AS expr1, contract_id AS expr2, contract_name AS expr3,
    member_name, site_name, address2, occupancy, stories, frame_type, foundation, floor_finish,
    ceiling_finish, inner_walls, electrical, plumbing, elevators, flood_zone, upkeep, ownership,
    vacant, year_renovated, appraiser_code, valuation_basis, remarks,
    county, 0 AS original_id, wind_territory,
    '999999' AS previous_crn, '1/1/1900' AS schedule_date, 'None' AS campus_type, address_id
FROM {{cleaned_buildings}} JOIN territory USING (member_id)
