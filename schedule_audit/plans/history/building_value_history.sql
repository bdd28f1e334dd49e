WITH states AS (
    SELECT *, (member_id, building_value, contents_value, land_improvement_value) AS tracked
    FROM {{asset_timeline}}
), starts AS (
    SELECT *, (lag(as_of) OVER asset, lag(tracked) OVER asset)
        IS DISTINCT FROM (previous_run, tracked) AS is_start
    FROM states WINDOW asset AS (PARTITION BY asset_id ORDER BY as_of)
), versions AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY asset_id ORDER BY as_of) AS version FROM starts
)
SELECT asset_id, min(as_of) AS valid_from, last(next_run ORDER BY as_of) AS valid_to,
    member_id, building_value, contents_value, land_improvement_value
FROM versions
GROUP BY asset_id, version, member_id, building_value, contents_value, land_improvement_value
