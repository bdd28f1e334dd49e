WITH feeds AS (
    SELECT 'property' AS line, asof_date FROM {{building_feed}}
    UNION ALL
    SELECT 'auto', asof_date FROM {{vehicle_feed}}
), published AS (
    SELECT as_of, if(g.line = 'property', 'building', 'vehicle') AS asset,
        count(asof_date) AS row_count
    FROM {{publish_gate}} g
    LEFT JOIN feeds f ON f.line = g.line AND asof_date = strftime(as_of, '%m/%d/%Y')
    WHERE NOT blocked
    GROUP BY ALL
)
SELECT as_of, section AS output, row_count FROM {{error_report}}
UNION ALL
SELECT as_of, asset || '_snapshot', row_count FROM published
UNION ALL
SELECT max(as_of), asset || '_csv', arg_max(row_count, as_of) FROM published GROUP BY asset
