WITH texts AS (
    SELECT row_id, as_of, member_id, asset_id,
        lower(regexp_replace(building_name || coalesce(address1, ''), '[^A-Za-z0-9]', '', 'g'))
            AS letters,
        list_distinct([letters[place:place + 2] FOR place IN range(1, length(letters) - 1)])
            AS grams
    FROM {{cleaned_buildings}}
    WHERE member_id <> '' AND length(letters) >= 3
), pairs AS (
    SELECT a.row_id AS row_id_a, b.row_id AS row_id_b, as_of, member_id,
        len(list_intersect(a.grams, b.grams)) / list_unique(a.grams || b.grams) AS similarity
    FROM texts a JOIN texts b USING (as_of, member_id)
    WHERE a.row_id < b.row_id AND (a.asset_id = b.asset_id) IS NOT TRUE
)
FROM pairs WHERE similarity >= 0.9
