SELECT as_of, download_id,
    count(member_id) AS total_count,
    coalesce(sum(building_value), 0) AS total_bldg_value,
    coalesce(sum(contents_value), 0) AS total_content_value,
    coalesce(sum(land_improvement_value), 0) AS total_li_value,
    total_bldg_value + total_content_value + total_li_value AS total_insurable_value,
    coalesce(sum(sqft_above), 0) + coalesce(sum(sqft_below), 0) AS total_sq_ft,
    count(vehicle_id) AS vehicle_count
FROM (FROM building_rows UNION ALL BY NAME SELECT as_of, download_id, vehicle_id FROM vehicle_rows)
GROUP BY as_of, download_id
