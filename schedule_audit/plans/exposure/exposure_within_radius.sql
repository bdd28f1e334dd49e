WITH located AS (
    SELECT row_id, as_of, member_id, worth, radians(lat_degrees) AS lat, radians(lon_degrees) AS lon
    FROM {{valued_buildings}} JOIN {{coordinate_degrees}} USING (row_id, as_of)
    WHERE in_bounds IS NOT NULL
)
SELECT a.row_id, a.as_of, count(*) AS nearby_rows, sum(b.worth)::DECIMAL(28, 2) AS nearby_value,
    count(DISTINCT b.member_id) AS nearby_members
FROM located a JOIN located b ON a.as_of = b.as_of AND b.lat BETWEEN a.lat - 1e-4 AND a.lat + 1e-4
WHERE pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)
    <= pow(sin(200 / 6371000 / 2), 2)
GROUP BY ALL
