"""Table input and output on the session catalog and on Parquet folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_parquet_table(spark: SparkSession, root: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a catalog table."""
    return spark.table(name)


def write_folder(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet folder, replacing what the folder held, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else df.sparkSession.read.parquet(path)


def snapshot_table(df: DataFrame, name: str, limit: int = 100, order_by: list[str] | str | None = None) -> DataFrame:
    """Create or replace table ``name`` with the first ``limit`` rows of ``df`` and return its rows.

    With ``order_by`` the rows are the first by that key (a top-k, not a
    full sort); without it any ``limit`` rows.
    """
    limited = df.orderBy(order_by).limit(limit) if order_by else df.limit(limit)
    limited.write.mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)


def ensure_table(spark: SparkSession, name: str, schema: StructType | str) -> None:
    """Create an empty table with ``schema`` unless ``name`` exists; existing rows are kept.

    The table reads its subfolders too, in which streams keep their batches.
    """
    if spark.catalog.tableExists(name):
        return
    spark.createDataFrame([], schema).write.option("recursiveFileLookup", "true").mode("ignore").saveAsTable(name)


def batch_folder(spark: SparkSession, name: str) -> str:
    """The folder of table ``name``, for batches in subfolders; an error if the table does not read those."""
    facts = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    if "recursivefilelookup=true" not in facts.get("Storage Properties", "").lower():
        raise ValueError(f"table {name} does not read subfolders; create it with ensure_table")
    return facts["Location"]


def stamp_column(now: dt.datetime | str | None = None):
    """``now`` (or the current time) written as ``yyyy-MM-dd HH:mm:ss`` text."""
    if now is None:
        return F.date_format(F.current_timestamp(), STAMP_FORMAT)
    if isinstance(now, dt.datetime):
        now = now.strftime("%Y-%m-%d %H:%M:%S")
    return F.date_format(F.to_timestamp_ntz(F.lit(now)), STAMP_FORMAT)


def append_stamped(df: DataFrame, name: str, stamp_col: str = "datetime", now=None) -> DataFrame:
    """Append ``df`` to table ``name`` with ``stamp_col`` set to ``now``, then return the whole table.

    The table must exist (see ``ensure_table``); columns are matched by name
    and the input's own ``stamp_col`` is replaced.
    """
    spark = df.sparkSession
    target = spark.table(name)
    stamped = df.withColumn(stamp_col, stamp_column(now))
    stamped.select(*[F.col(f.name).cast(f.dataType) for f in target.schema.fields]).write.mode("append").saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
