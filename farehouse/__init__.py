"""Load monthly taxi trip files into a star schema and build reports with Spark and Parquet."""

__version__ = "0.1.0"
