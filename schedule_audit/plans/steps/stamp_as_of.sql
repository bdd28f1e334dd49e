SELECT strftime(as_of, '%m/%d/%Y') AS asof_date, * FROM {{cleaned_buildings}}
