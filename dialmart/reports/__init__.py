"""Reports on the staged records, for finance, customer service and network operations.

Each report is a DataFrame transformation, followed in its module by a named query that runs it
on the tables in a data directory.
"""
