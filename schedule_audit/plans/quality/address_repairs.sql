WITH tested AS (
    SELECT b.row_id, rule_no, b.as_of, b.member_id, site_id, asset_id, e.row_id IS NOT NULL AS fails,
        ['address1', 'city', 'state', 'zip'][rule_no - 6] AS column_name,
        [address1, city, state, zip][rule_no - 6] AS value
    FROM (SELECT *, unnest([7, 8, 9, 10]) AS rule_no FROM {{cleaned_buildings}}) b
    LEFT JOIN {{building_address_errors}} e USING (row_id, rule_no)
), offers AS (
    SELECT f.row_id, rule_no, 'site' AS source, as_of, d.value
    FROM tested f JOIN tested d USING (as_of, member_id, site_id, rule_no)
    WHERE f.fails AND NOT d.fails AND member_id <> '' AND site_id <> ''
    UNION ALL
    SELECT f.row_id, rule_no, 'history', d.as_of, d.value
    FROM tested f JOIN tested d USING (asset_id, rule_no)
    WHERE f.fails AND NOT d.fails AND d.as_of < f.as_of
), latest AS (
    FROM offers QUALIFY as_of = max(as_of) OVER (PARTITION BY row_id, rule_no)
), winners AS (
    SELECT row_id, rule_no, source, value, count(*) AS votes,
        sum(count(*)) OVER (PARTITION BY row_id, rule_no)::BIGINT AS donors
    FROM latest GROUP BY row_id, rule_no, source, value
    QUALIFY row_number() OVER (PARTITION BY row_id, rule_no ORDER BY count(*) DESC, value) = 1
)
SELECT row_id, rule_no, as_of, column_name, f.value AS bad_value, coalesce(source, 'none') AS source,
    w.value AS suggested_value, coalesce(donors, 0) AS donors, coalesce(votes, 0) AS votes
FROM tested f LEFT JOIN winners w USING (row_id, rule_no)
WHERE fails
