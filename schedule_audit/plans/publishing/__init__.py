"""Pipeline outputs: an error report for reviewers and gated, date-partitioned warehouse feeds."""
