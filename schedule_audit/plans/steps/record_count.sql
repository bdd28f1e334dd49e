SELECT as_of, download_id, total_count, vehicle_count FROM {{download_totals}}
