"""Declared schemas of the stored tables and the scan that opens them.

Every table is read under its declared schema, never an inferred one, so a
file that lacks a column reads it as null and a type change in the files is
caught at read time. Parquet is the default format; any other file format
Spark can read (json, orc, csv, ...) is accepted with its reader options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark DDL of each stored table, in column order.
TABLE_DDL = {
    "users": "_id STRING, name STRING, email STRING, password STRING, "
             "created_at TIMESTAMP, modified_at TIMESTAMP, active BOOLEAN",
    "workspaces": "_id STRING, name STRING, url_image STRING, created_at TIMESTAMP, "
                  "modified_at TIMESTAMP, active BOOLEAN",
    "channels": "_id STRING, id_workspace STRING, name STRING, active BOOLEAN, "
                "created_at TIMESTAMP, modified_at TIMESTAMP",
    "members": "_id STRING, id_user STRING, id_workspace STRING, role STRING, created_at TIMESTAMP",
    "messages": "_id STRING, chanel_id STRING, sender_member_id STRING, content STRING, "
                "created_at TIMESTAMP",
    "requests": "seq BIGINT, received_at TIMESTAMP, route STRING, target_id STRING, body STRING",
    "products": "id BIGINT, title STRING, price DECIMAL(18,2), stock BIGINT",
    "stores": "store_id BIGINT, name STRING, cash DECIMAL(38,6)",
    "store_items": "seq BIGINT, store_id BIGINT, item_id BIGINT, name STRING, description STRING, "
                   "price DECIMAL(18,2), stock BIGINT, margin DECIMAL(9,4)",
    "store_ops": "seq BIGINT, store_id BIGINT, op STRING, item_id BIGINT, qty BIGINT, name STRING, "
                 "description STRING, price DECIMAL(18,2), margin DECIMAL(9,4), op_time TIMESTAMP",
    "supplier_items": "seq BIGINT, supplier_id BIGINT, item_id BIGINT, name STRING, "
                      "description STRING, price DECIMAL(18,2), stock BIGINT",
    "supplier_orders": "seq BIGINT, supplier_id BIGINT, item_id BIGINT, qty BIGINT, "
                       "ordered_at TIMESTAMP",
}

# Tables whose rows may be delivered more than once: identical copies share
# this key and count once wherever a job works on distinct records.
COPY_KEYS = {
    "messages": "_id",
    "requests": "seq",
    "store_ops": "seq",
}

CHAT_TABLES = ("users", "workspaces", "channels", "members", "messages")


def table_schema(name: str) -> StructType:
    """The declared schema of a stored table."""
    return StructType.fromDDL(TABLE_DDL[name])


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def scan_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet",
               options: dict | None = None, path: str | None = None) -> DataFrame:
    """Open a stored table by name under its declared schema.

    Rows come back exactly as stored, repeated copies included. ``fmt`` and
    ``options`` go straight to the DataFrame reader, so a connector on the
    classpath can be used the same way as the built-in file formats.
    """
    reader = spark.read.schema(table_schema(name)).format(fmt)
    if options:
        reader = reader.options(**options)
    return reader.load(path or table_path(tables_dir, name, fmt))


def distinct_records(df: DataFrame, name: str) -> DataFrame:
    """Drop repeated deliveries of the same record (rows equal in the copy key).

    Implemented as an aggregate on the key, which Spark runs with a map-side
    partial step, so copies are merged before the shuffle.
    """
    key = COPY_KEYS.get(name)
    return df.dropDuplicates([key]) if key else df


def load(spark: SparkSession, tables_dir: str, name: str, distinct: bool = False) -> DataFrame:
    """Scan a table; with ``distinct`` repeated deliveries count once."""
    df = scan_table(spark, tables_dir, name)
    return distinct_records(df, name) if distinct else df
