WITH parts AS (
    SELECT row_id, as_of,
        regexp_extract(latitude, '^([NS]) (\d{1,3}) (\d\d?(?:\.\d+)?)$', ['side', 'd', 'm']) AS lat,
        regexp_extract(longitude, '^([EW]) (\d{1,3}) (\d\d?(?:\.\d+)?)$', ['side', 'd', 'm']) AS lon
    FROM building_rows
), sizes AS (
    SELECT *,
        try_cast(lat.m AS DOUBLE) AS lat_minutes, try_cast(lon.m AS DOUBLE) AS lon_minutes,
        try_cast(lat.d AS DOUBLE) + lat_minutes / 60 AS lat_size,
        try_cast(lon.d AS DOUBLE) + lon_minutes / 60 AS lon_size
    FROM parts
)
SELECT row_id, as_of,
    CASE WHEN lat_minutes < 60 AND lat_size <= 90 THEN if(lat.side = 'N', lat_size, 0 - lat_size)
        END AS lat_degrees,
    CASE WHEN lon_minutes < 60 AND lon_size <= 180 THEN if(lon.side = 'E', lon_size, 0 - lon_size)
        END AS lon_degrees,
    CASE WHEN lat_degrees + lon_degrees IS NOT NULL
        THEN floor(lat_degrees) BETWEEN 25 AND 36 AND floor(-lon_degrees) BETWEEN 93 AND 106
        END AS in_bounds,
    row_id IN (SELECT row_id FROM {{building_failures}} WHERE rule_no IN (12, 14)) AS pattern_denied
FROM sizes
