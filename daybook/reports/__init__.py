"""Read-only reports.

Each report is a DataFrame transformation, which also works on warehouse tables, followed by an entry
point that runs it on the tables in a data directory. Module ``x_sql`` holds the DuckDB reference
queries for module ``x``, and the tests compare their results.
"""
