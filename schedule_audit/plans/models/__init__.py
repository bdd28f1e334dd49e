"""Models that predict missing or suspect field values from the other records."""
