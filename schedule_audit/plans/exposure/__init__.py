"""Exposure jobs: insured values and their geographic distribution."""
