SELECT b.* EXCLUDE (download_id, landed_at) REPLACE (
    i.member_id AS member_id, i.site_id AS site_id, i.building_id AS building_id,
    d.parsed_on AS inspected_on
)
FROM building_rows b
JOIN {{clean_identifiers}} i ON i.line = 'property' AND i.row_id = b.row_id
JOIN {{parse_dates}} d ON d.line = 'property' AND d.row_id = b.row_id
