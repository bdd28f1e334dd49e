WITH sections (section_no, section) AS (
    VALUES (1, 'compare'), (2, 'Vehicle Errors'), (3, 'Property Errors'),
        (4, 'property_in_download'), (5, 'property_in_force'), (6, 'vehicle_in_force'),
        (7, 'vehicle_in_download')
), entries (section_no, as_of) AS (
    SELECT 1, as_of FROM {{control_variance}}
    UNION ALL SELECT 2, as_of FROM {{vehicle_errors}}
    UNION ALL SELECT 3, as_of FROM {{building_failures}}
    UNION ALL SELECT 4, as_of FROM {{buildings_without_coverage}}
    UNION ALL SELECT 5, as_of FROM {{members_without_buildings}}
    UNION ALL SELECT 6, as_of FROM {{members_without_vehicles}}
    UNION ALL SELECT 7, as_of FROM {{vehicles_without_coverage}}
)
SELECT as_of, section_no, section,
    (SELECT count(*) FROM entries e WHERE e.as_of = run.as_of AND e.section_no = s.section_no)
        AS row_count
FROM (SELECT as_of FROM building_rows UNION SELECT as_of FROM vehicle_rows) run, sections s
