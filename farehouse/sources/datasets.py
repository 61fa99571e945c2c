"""Readers for a data directory with one ``<table>.parquet`` file or directory per input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from farehouse import schemas
from farehouse.cleaning.lookups import LOOKUPS, Lookup
from farehouse.schemas import LOOKUP_POSITION, STRING, columns
from farehouse.sources import files
from farehouse.sources.streams import stream_parquet

MAX_BYTES_SETTING = "spark.farehouse.maxBytesPerTrigger"

TABLES = {
    "trip_records": schemas.RAW_TRIP,
    "trip_reissues": schemas.RAW_TRIP,
    "trip_changes": schemas.TRIP_CHANGE,
    "zone_lookup": columns(schemas.RAW_ZONE, LOOKUP_POSITION),
    "payment_lookup": columns(schemas.RAW_PAYMENT, LOOKUP_POSITION),
    "trip_type_lookup": columns(schemas.RAW_TRIP_TYPE, LOOKUP_POSITION),
    "lookup_files": columns(file_path=STRING, lookup_name=STRING, csv_text=STRING),
    "load_control": schemas.LOAD_CONTROL,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Undeclared columns are never read."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all published monthly trip files into one DataFrame."""
    return read_table(spark, data_dir, "trip_records")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table from a single file, a directory or a partitioned directory.

    The ``spark.farehouse.maxBytesPerTrigger`` setting limits the micro-batch size.
    """
    path = f"{data_dir}/{name}.parquet"
    max_bytes = int(spark.conf.get(MAX_BYTES_SETTING, "0"))
    if not files.is_folder(spark, path):
        # A streaming file source requires a directory or a glob pattern.
        path = f"{data_dir}/{{{name}.parquet}}"
    return stream_parquet(spark, path, TABLES[name], max_bytes)


def read_lookup(spark: SparkSession, data_dir: str, lookup: Lookup) -> DataFrame:
    """Read all editions of a lookup and add the bronze lineage columns."""
    name = f"{lookup.name}_lookup"
    lineage = {
        "file_name": lit(f"{data_dir}/{name}.parquet"),
        "created_on": current_timestamp(),
    }
    return read_table(spark, data_dir, name).withColumns(lineage)


def read_lookups(spark: SparkSession, data_dir: str) -> dict[Lookup, DataFrame]:
    """Read all editions of all three lookups."""
    return {lookup: read_lookup(spark, data_dir, lookup) for lookup in LOOKUPS}
