SELECT * FROM (
    SELECT row_id, b.as_of, b.member_id, b.site_id, b.asset_id,
        worth::DECIMAL(28, 2) AS insurable_value, b.inspected_on,
        CASE WHEN worth >= 10000000 THEN 3 WHEN worth >= 1000000 THEN 5 ELSE 10 END AS interval_years,
        (b.inspected_on + to_years(interval_years))::DATE AS due_on,
        (b.as_of - due_on)::INTEGER AS days_overdue,
        CASE WHEN raw.inspected_on IS NULL THEN 'never' WHEN b.inspected_on IS NULL THEN 'unreadable'
            WHEN due_on < b.as_of THEN 'overdue' END AS reason
    FROM {{valued_buildings}} b JOIN building_rows raw USING (row_id)
)
WHERE reason IS NOT NULL
