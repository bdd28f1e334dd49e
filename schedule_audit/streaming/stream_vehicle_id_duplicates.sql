SELECT v.as_of, v.vehicle_id, count(*) AS occurrences, count(DISTINCT download_id) AS downloads,
    min(row_id) AS first_row_id, first(v.member_id ORDER BY row_id) AS first_member_id
FROM {{cleaned_vehicles}} v JOIN vehicle_rows USING (row_id)
GROUP BY ALL
HAVING count(*) > 1
