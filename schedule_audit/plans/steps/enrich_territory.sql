SELECT row_id, as_of, member_id, county, wind_territory
FROM {{cleaned_buildings}} JOIN territory USING (member_id)
