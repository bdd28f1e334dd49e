"""Data quality rules: check types, the two built-in rule sets and JSON rule configuration."""
