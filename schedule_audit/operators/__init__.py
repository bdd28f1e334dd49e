"""Schema-agnostic DataFrame operators that take column names as arguments.

All operators assume the data may be skewed, with a single key holding a large share of the rows.
"""
