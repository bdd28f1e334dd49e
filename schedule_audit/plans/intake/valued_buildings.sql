SELECT *,
    coalesce(building_value, 0)::DECIMAL(28, 2) + coalesce(contents_value, 0)
        + coalesce(land_improvement_value, 0) AS worth,
    coalesce(sqft_above, 0)::DECIMAL(28, 2) + coalesce(sqft_below, 0) AS area
FROM {{cleaned_buildings}}
