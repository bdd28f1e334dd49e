SELECT as_of, download_id, COLUMNS('total_(bldg|content|li)_value')::DECIMAL(28, 2)
FROM {{download_totals}}
