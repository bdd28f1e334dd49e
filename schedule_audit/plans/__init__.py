"""The jobs, grouped by the question they answer.

Each module has its logic as functions over DataFrames, followed by named queries that apply it to
a data folder. A `.sql` file beside it states the same result independently, for the tests.
"""
