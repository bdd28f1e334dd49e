SELECT strftime(as_of, '%m/%d/%Y') AS asof_date, * EXCLUDE (row_id, as_of, site_id)
FROM {{cleaned_vehicles}}
