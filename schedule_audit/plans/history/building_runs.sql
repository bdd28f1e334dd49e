SELECT as_of, row_number() OVER in_order AS run_no,
    lag(as_of) OVER in_order AS previous_run, lead(as_of) OVER in_order AS next_run
FROM (SELECT DISTINCT as_of FROM building_rows)
WINDOW in_order AS (ORDER BY as_of)
