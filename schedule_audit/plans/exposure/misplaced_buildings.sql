WITH centred AS (
    SELECT c.*, member_id, site_id, count(*) OVER site AS site_rows,
        median(lat_degrees) OVER site AS centre_lat, median(lon_degrees) OVER site AS centre_lon
    FROM {{coordinate_degrees}} c JOIN {{cleaned_buildings}} USING (row_id)
    WHERE in_bounds IS NOT NULL AND member_id <> '' AND site_id <> ''
    WINDOW site AS (PARTITION BY c.as_of, member_id, site_id)
)
SELECT row_id, as_of, member_id, site_id, site_rows, centre_lat, centre_lon,
    2 * 6371000 * asin(least(1, sqrt(
        sin(radians(lat_degrees - centre_lat) / 2) ** 2
        + cos(radians(lat_degrees)) * cos(radians(centre_lat))
            * sin(radians(lon_degrees - centre_lon) / 2) ** 2
    ))) AS distance_metres,
    pattern_denied
FROM centred
WHERE site_rows >= 3 AND distance_metres > 1000
