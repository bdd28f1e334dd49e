-- Members with auto coverage in force on each run's date.
SELECT cdnum, as_of, contract_no
FROM auto_roster
