"""Change detection and history tracking across runs."""
