WITH texts AS (
    SELECT 'property' AS line, row_id, inspected_on AS raw_text FROM building_rows
    UNION ALL
    SELECT 'auto', row_id, acquired_on FROM vehicle_rows
), moments AS (
    SELECT *, CASE
        WHEN regexp_full_match(raw_text, '\d\d?/\d\d?/\d{4}( \d\d?:\d\d:\d\d [AP]M)?')
            THEN try_strptime(raw_text, ['%m/%d/%Y', '%m/%d/%Y %I:%M:%S %p'])
        WHEN regexp_full_match(raw_text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d)?')
            THEN try_strptime(replace(raw_text, 'T', ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
        END AS moment
    FROM texts
)
SELECT line, row_id, raw_text,
    CASE WHEN year(moment) > 0 THEN moment::DATE END AS parsed_on,
    CASE WHEN raw_text IS NULL THEN 'missing' WHEN parsed_on IS NULL THEN 'bad' ELSE 'ok' END
        AS status
FROM moments
