"""Validation queries that report rule failures and prioritize them for remediation."""
