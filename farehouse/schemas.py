"""Schemas of the source files ingested into the data lake."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(*base_schemas: StructType, **dtypes: DataType) -> StructType:
    """Concatenate the base schemas and append a nullable field for each keyword argument."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in dtypes.items()]
    )


# Partition columns for the month of a trip's source file, which may differ from the pickup month.
FILE_MONTH = ("year", "month")

RAW_TRIP = columns(
    vendorid=INT,
    lpep_pickup_datetime=TIMESTAMP_NTZ,
    lpep_dropoff_datetime=TIMESTAMP_NTZ,
    store_and_fwd_flag=STRING,
    ratecodeid=BIGINT,
    pulocationid=INT,
    dolocationid=INT,
    passenger_count=BIGINT,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    ehail_fee=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    payment_type=BIGINT,
    trip_type=BIGINT,
    congestion_surcharge=DOUBLE,
    year=INT,
    month=INT,
)

# A raw trip with file lineage columns, as it appears in the change feed. Times are UTC.
LOADED_TRIP = columns(RAW_TRIP, file_name=STRING, created_on=TIMESTAMP_NTZ)

TRIP_CHANGE = columns(
    LOADED_TRIP,
    change_type=STRING,
    commit_version=BIGINT,
    commit_timestamp=TIMESTAMP_NTZ,
)

# All lookup columns are strings, and the first column is the natural key.
RAW_ZONE = columns(locationid=STRING, borough=STRING, zone=STRING, service_zone=STRING)
RAW_PAYMENT = columns(payment_type_code=STRING, payment_type=STRING)
RAW_TRIP_TYPE = columns(trip_type=STRING, description=STRING)

# The edition (delivered version) of the lookup that a row belongs to, and its position in the file.
LOOKUP_POSITION = columns(edition=INT, line_no=BIGINT)

LOAD_CONTROL = columns(year=STRING, month=STRING, enabled=BOOLEAN)
