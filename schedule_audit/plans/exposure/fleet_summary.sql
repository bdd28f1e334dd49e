WITH coded AS (
    SELECT *,
        nullif(regexp_extract(vehicle_type, 'BB1|BB2|CC1|EV1|MM1|TT1|TT2|TT3'), '')
            AS vehicle_class,
        nullif(regexp_extract(description, 'BB1|BB2|CC1|EV1|MM1|TT1|TT2|TT3'), '') AS described
    FROM {{cleaned_vehicles}}
)
SELECT as_of, member_id, vehicle_class, count(*) AS vehicles,
    coalesce(sum(purchase_price), 0)::DECIMAL(28, 2) AS total_purchase_price,
    count(*) FILTER (described <> vehicle_class) AS class_conflicts,
    median(year(as_of) - model_year) FILTER (model_year BETWEEN 1937 AND year(as_of) + 2)
        AS median_age
FROM coded
GROUP BY as_of, member_id, vehicle_class
