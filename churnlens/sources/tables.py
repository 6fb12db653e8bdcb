"""Declared schemas and readers for the bank's tables.

Each table is stored as Parquet under ``<source>/<name>.parquet`` (a file or a
folder of files). Reading with a declared schema avoids schema inference and
fails fast when a delivery changes shape; Catalyst still prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CUSTOMERINFO = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("surname", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("estimated_salary", MONEY),
        T.StructField("geography", T.StringType()),
        T.StructField("bank_doj", T.StringType()),
    ]
)

ACCOUNT_STATE = [
    T.StructField("credit_score", T.IntegerType()),
    T.StructField("tenure", T.IntegerType()),
    T.StructField("balance", MONEY),
    T.StructField("num_of_products", T.IntegerType()),
    T.StructField("has_credit_card", T.IntegerType()),
    T.StructField("is_active_member", T.IntegerType()),
    T.StructField("exited", T.IntegerType()),
]

BANKCHURN = T.StructType(
    [T.StructField("customer_id", T.LongType())]
    + ACCOUNT_STATE
    + [
        T.StructField("credit_card", T.StringType()),
        T.StructField("active_customer", T.StringType()),
        T.StructField("exit_customer", T.StringType()),
    ]
)

EXITCUSTOMERS = T.StructType(
    [T.StructField("exit_id", T.IntegerType()), T.StructField("exit_category", T.StringType())]
)

ACCOUNT_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("load_ts", T.TimestampType()),
    ]
    + ACCOUNT_STATE
    + [T.StructField("channel", T.StringType())]
)

CRM_CONTACTS = T.StructType(
    [
        T.StructField("contact_id", T.LongType()),
        T.StructField("customer_key", T.StringType()),
        T.StructField("contact_ts", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

PRODUCT_HOLDINGS = T.StructType(
    [
        T.StructField("holding_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
        T.StructField("open_reason", T.StringType()),
        T.StructField("close_reason", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "customerinfo": CUSTOMERINFO,
    "bankchurn": BANKCHURN,
    "exitcustomers": EXITCUSTOMERS,
    "account_updates": ACCOUNT_UPDATES,
    "crm_contacts": CRM_CONTACTS,
    "product_holdings": PRODUCT_HOLDINGS,
}

STATE_COLUMNS = [f.name for f in ACCOUNT_STATE]


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``source`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name))


def stream_table(
    spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` as a stream of Parquet files.

    ``source`` may be a folder that receives new files, or a folder holding a
    single ``<name>.parquet`` file; a one-character glob lets the file source
    treat that single file as the whole stream.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(source, name)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
