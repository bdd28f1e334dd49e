SELECT *, strptime(asof_date, '%m/%d/%Y')::DATE AS as_of FROM {{vehicle_feed}}
