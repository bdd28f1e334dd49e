SELECT page_id, as_of, download_id, count_label,
    CASE WHEN regexp_full_match(digits, '\d{1,18}') THEN digits::BIGINT END AS vehicle_count
FROM (
    SELECT *, regexp_replace(count_label, 'records selected|[(),\t-\r\x{85}\pZ]', '', 'g') AS digits
    FROM summary_pages
)
