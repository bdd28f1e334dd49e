WITH counted AS (
    SELECT row_id, 0 AS rule_no FROM building_rows
    UNION ALL
    SELECT row_id, rule_no FROM {{building_failures}}
), segments AS (
    SELECT as_of, rule_no, count(*) AS n,
        [scope, occupancy, ownership, valuation_basis, appraiser_code, region_code] AS t
    FROM counted JOIN building_rows USING (row_id)
    GROUP BY as_of, rule_no,
        CUBE (scope, occupancy, ownership, valuation_basis, appraiser_code, region_code)
    HAVING list_count(t) = 6 - bit_count(
        grouping(scope, occupancy, ownership, valuation_basis, appraiser_code, region_code))
), shares AS (
    SELECT as_of, f.rule_no, t, s.n AS segment_rows, f.n AS failed_rows
    FROM segments f JOIN segments s USING (as_of, t)
    WHERE f.rule_no > 0 AND s.rule_no = 0
), outstanding AS (
    SELECT s.*, (s.failed_rows / s.segment_rows) / (run.failed_rows / run.segment_rows) AS lift
    FROM shares s JOIN shares run USING (as_of, rule_no)
    WHERE list_count(run.t) = 0 AND s.failed_rows >= 10
        AND s.failed_rows * run.segment_rows >= 3 * s.segment_rows * run.failed_rows
)
SELECT as_of, rule_no, t[1] AS scope, t[2] AS occupancy, t[3] AS ownership, t[4] AS valuation_basis,
    t[5] AS appraiser_code, t[6] AS region_code, segment_rows, failed_rows, lift
FROM outstanding s
WHERE NOT EXISTS (
    FROM outstanding b
    WHERE b.as_of = s.as_of AND b.rule_no = s.rule_no AND list_count(b.t) < list_count(s.t)
        AND list_bool_and([b.t[i] IS NULL OR b.t[i] IS NOT DISTINCT FROM s.t[i] FOR i IN range(1, 7)])
)
