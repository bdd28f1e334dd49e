SELECT as_of, download_id, total_sq_ft::DECIMAL(28, 2) AS total_sq_ft FROM {{download_totals}}
