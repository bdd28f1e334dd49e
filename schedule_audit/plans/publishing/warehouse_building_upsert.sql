WITH open_runs AS (SELECT as_of FROM {{publish_gate}} WHERE line = 'property' AND NOT blocked)
SELECT asset_id, member_id, building_name, county, wind_territory,
    building_value, contents_value, land_improvement_value,
    min(as_of) OVER (PARTITION BY asset_id) AS first_as_of, as_of AS last_as_of,
    as_of = (SELECT max(as_of) FROM open_runs) AS active
FROM {{cleaned_buildings}} JOIN territory USING (member_id) JOIN open_runs USING (as_of)
WHERE asset_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY asset_id ORDER BY as_of DESC, row_id, wind_territory NULLS LAST, county NULLS LAST
) = 1
