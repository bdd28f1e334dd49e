"""Data sources: Parquet tables, landing directories, HTML documents and relational databases."""
