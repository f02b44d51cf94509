"""Reading and writing tables: CSV, Parquet, the catalog and relational databases."""
