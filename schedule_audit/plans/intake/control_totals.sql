-- Holds for totals tables without comments, hidden or spanned cells, or further nested tables.
WITH current AS (
    SELECT *,
        split(split(split(html, '<table')[3], '</table>')[1], '<tr')[2:] AS table_rows,
        regexp_replace(count_label, 'records selected|[(),\t-\r\x{85}\pZ]', '', 'g') AS digits
    FROM summary_pages
    QUALIFY row_number() OVER (
        PARTITION BY as_of, download_id ORDER BY saved_at DESC, page_id DESC) = 1
), grids AS (
    SELECT *, coalesce(len(table_rows) = 2, false) AS readable,
        [
            [
                trim(regexp_replace(cell, '<[^>]*>|\n|,', '', 'g'))
                FOR cell IN regexp_split_to_array(table_row, '<t[dh][^>]*>')[2:]
            ]
            FOR table_row IN table_rows
        ] AS grid
    FROM current
), numbers AS (
    SELECT *,
        [if(readable AND regexp_full_match(cell, '-?\d+(\.\d+)?'), cell, NULL) FOR cell IN grid[2]]
            AS number,
        number[list_position(grid[1], 'Total Count')] AS stated_count
    FROM grids
)
SELECT as_of, download_id, page_id, readable,
    try_cast(if(stated_count LIKE '%.%', NULL, stated_count) AS BIGINT) AS total_count,
    try_cast(number[list_position(grid[1], 'Total Bldg Value')] AS DECIMAL(28, 2))
        AS total_bldg_value,
    try_cast(number[list_position(grid[1], 'Total Content Value')] AS DECIMAL(28, 2))
        AS total_content_value,
    try_cast(number[list_position(grid[1], 'Total LI Value')] AS DECIMAL(28, 2)) AS total_li_value,
    try_cast(number[list_position(grid[1], 'Total Insurable Value')] AS DECIMAL(28, 2))
        AS total_insurable_value,
    try_cast(number[list_position(grid[1], 'Total Sq.Ft.')] AS DECIMAL(28, 2)) AS total_sq_ft,
    CASE WHEN regexp_full_match(digits, '\d{1,18}') THEN digits::BIGINT END AS vehicle_count
FROM numbers
