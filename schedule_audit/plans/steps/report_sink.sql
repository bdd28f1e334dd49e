SELECT * FROM {{control_variance}}
