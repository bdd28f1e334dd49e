SELECT as_of, download_id, total_insurable_value::DECIMAL(28, 2) AS total_insurable_value
FROM {{download_totals}}
