"""Data quality checks beyond the fixed validation rules, and suggestions for new rules."""
