WITH assets AS (
    SELECT true AS is_building, as_of, member_id, worth,
        row_id IN (SELECT row_id FROM {{building_failures}}) AS fails
    FROM {{valued_buildings}}
    UNION ALL
    SELECT false, as_of, member_id, 0, row_id IN (SELECT row_id FROM {{vehicle_errors}})
    FROM {{cleaned_vehicles}}
), m AS (
    SELECT as_of, member_id,
        count(*) FILTER (is_building) AS buildings,
        count(*) FILTER (NOT is_building) AS vehicles,
        count(*) FILTER (is_building AND fails) AS failing_buildings,
        count(*) FILTER (NOT is_building AND fails) AS failing_vehicles,
        sum(worth)::DECIMAL(28, 2) AS insurable_value,
        sum(if(fails, worth, 0))::DECIMAL(28, 2) AS failing_value
    FROM assets GROUP BY ALL
)
SELECT *,
    EXISTS (FROM property_roster r WHERE r.as_of = m.as_of AND r.member_id = m.member_id)
        AS property_in_force,
    EXISTS (FROM auto_roster r WHERE r.as_of = m.as_of AND r.member_id = m.member_id)
        AS auto_in_force,
    rank() OVER (PARTITION BY as_of ORDER BY failing_value DESC) AS follow_up_rank
FROM m
