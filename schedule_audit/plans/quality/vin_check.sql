WITH vins AS (
    SELECT row_id, as_of, member_id,
        translate(vin, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS vin
    FROM {{cleaned_vehicles}}
), sums AS (
    SELECT *, list_sum([
        (instr('0123456789.ABCDEFGH..JKLMN.P.R..STUVWXYZ', vin[place]) - 1) % 10
            * [8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2][place]
        FOR place IN generate_series(1, 17)
    ]) % 11 AS remainder
    FROM vins
)
SELECT row_id, as_of, vin,
    CASE WHEN vin IS NULL OR vin = '' THEN 'missing'
        WHEN length(vin) <> 17 THEN 'bad_length'
        WHEN NOT regexp_full_match(vin, '[0-9A-HJ-NPR-Z]*') THEN 'bad_character'
        WHEN vin[9] <> if(remainder = 10, 'X', remainder::VARCHAR) THEN 'bad_check_digit'
        ELSE 'ok' END AS status,
    if(length(vin) = 17, count(*) OVER same_vin, NULL) AS listings,
    if(length(vin) = 17, count(DISTINCT member_id) OVER same_vin, NULL) AS members
FROM sums
WINDOW same_vin AS (PARTITION BY as_of, vin)
