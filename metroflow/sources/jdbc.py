"""The stored fact in a relational database, read and written through Spark's JDBC source.

Reads are split into parallel range reads on a numeric or date column;
filters written on the DataFrame are pushed into the database query; writes
go in batches and, when replacing, truncate the table so its definition
(types, indexes, grants) is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.schema import BOARDING


def read_fact_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str = "service_date",
    lower_bound: str = "2008-01-01",
    upper_bound: str = "2022-01-01",
    num_partitions: int = 16,
) -> DataFrame:
    """Read the whole table in ``num_partitions`` parallel ranges of ``partition_column``.

    Rows outside the bounds (and NULLs) still land in the first or last
    range, so every row is read exactly once.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", lower_bound)
        .option("upperBound", upper_bound)
        .option("numPartitions", num_partitions)
        .load()
    )


def read_boardings_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                        **ranges) -> DataFrame:
    """Boarding rows only; the equality filter is evaluated by the database (see ``PushedFilters``)."""
    return read_fact_jdbc(spark, url, table, properties, **ranges).where(F.col("direction") == BOARDING)


def write_fact_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
                    properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Write rows in batches of ``batch_size``; ``mode`` is ``append`` or ``replace``.

    ``replace`` truncates the existing table instead of dropping it, so its
    definition stays as the database administrator made it.
    """
    if mode not in ("append", "replace"):
        raise ValueError("mode must be 'append' or 'replace'")
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    if mode == "replace":
        writer = writer.option("truncate", True).mode("overwrite")
    else:
        writer = writer.mode("append")
    writer.save()
