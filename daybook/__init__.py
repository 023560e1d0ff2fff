"""Daily booking and customer ETL on Spark: data quality checks, fact table, customer history and reports."""

__version__ = "0.1.0"
