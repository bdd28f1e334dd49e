"""Queries that run a single audit step or rule in isolation, for debugging unexpected results."""
