SELECT v.* EXCLUDE (download_id, landed_at) REPLACE (
    i.member_id AS member_id, i.site_id AS site_id, i.vin AS vin, d.parsed_on AS acquired_on
)
FROM vehicle_rows v
JOIN {{clean_identifiers}} i ON i.line = 'auto' AND i.row_id = v.row_id
JOIN {{parse_dates}} d ON d.line = 'auto' AND d.row_id = v.row_id
