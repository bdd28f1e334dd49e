WITH costs AS (
    SELECT row_id, as_of, occupancy, building_value::DOUBLE / area::DOUBLE AS unit_cost
    FROM {{valued_buildings}}
    WHERE building_value > 0 AND area > 0
), compared AS (
    SELECT *, median(unit_cost) OVER same_use AS peer_median, count(*) OVER same_use AS peers
    FROM costs WINDOW same_use AS (PARTITION BY as_of, occupancy)
)
SELECT *, if(unit_cost > peer_median, 'high', 'low') AS direction
FROM compared
WHERE unit_cost > peer_median * 3 OR unit_cost < peer_median / 3
