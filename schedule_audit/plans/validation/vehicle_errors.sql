WITH v AS {{cleaned_vehicles}},
descriptions (phrase) AS (
    VALUES ('BB1 - BUS SEATING 1 - 20'), ('BB2 - BUS SEATING 21+'), ('CC1 - CAR / SUV'),
        ('EV1 - EMERGENCY OR HIGHLY MODIFIED SERVICE VEHICLE'), ('MM1 - MOBILE EQUIPMENT'),
        ('TT1 - TRUCK / VAN (0 - 5 TON)'), ('TT2 - LARGE TRUCK 5+ TONS'),
        ('TT3 - TRAILER / MOTORCYCLE'), ('TT3 - TRAILER /MOTORCYCLE')
), failures (row_id, rule_no, error_type) AS (
    SELECT row_id, 1, 'Vehicle- Description Error' FROM v
        WHERE NOT EXISTS (FROM descriptions WHERE contains(description, phrase))
    UNION ALL SELECT row_id, 2, 'Vehicle- Year Error' FROM v
        WHERE model_year < 1937 OR model_year > year(as_of) + 2
    UNION ALL SELECT row_id, 3, 'Vehicle- Date Acquired Error' FROM v
        WHERE (acquired_on < DATE '1957-01-01' OR acquired_on > as_of)
            AND acquired_on <> DATE '1900-01-01'
    UNION ALL SELECT row_id, 4, 'Vehicle- Type Error' FROM v
        WHERE NOT regexp_matches(vehicle_type, 'BB1|BB2|CC1|EV1|MM1|TT1|TT2|TT3')
    UNION ALL SELECT row_id, 5, 'Vehicle-Vehicle ID Duplicate' FROM v
        QUALIFY row_id > min(row_id) OVER (PARTITION BY as_of, vehicle_id)
)
SELECT row_id, rule_no, v.* EXCLUDE (row_id), error_type
FROM failures JOIN v USING (row_id)
