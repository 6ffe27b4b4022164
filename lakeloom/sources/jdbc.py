"""Relational tables through Spark's JDBC data source.

Reads are split across tasks by a numeric column's range; appends are
batched and run per partition, so each partition commits on its own and a
failed task is retried by Spark. The database's own constraints check the
appended rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole table in ``num_partitions`` parallel range scans.

    The column's bounds are read first with one small aggregate query, so
    the ranges cover every row.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}", **props)
        .load()
        .collect()[0]
    )
    if bounds["lo"] is None:
        return spark.read.format("jdbc").options(url=url, dbtable=table, **props).load()
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def append_jdbc_table(
    rows: DataFrame,
    url: str,
    table: str,
    batch_size: int = 10_000,
    max_connections: int | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Append ``rows`` to an existing table in batches of ``batch_size``.

    ``max_connections`` caps the number of partitions writing at once so the
    database is not flooded by a large cluster.
    """
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    if max_connections and rows.rdd.getNumPartitions() > max_connections:
        rows = rows.coalesce(max_connections)
    rows.write.mode("append").jdbc(url, table, properties=props)


def typed_columns(rows: DataFrame, mapping: list[tuple[str, str, str]]) -> DataFrame:
    """Rename and cast columns to a target table's layout: (target, source, type)."""
    return rows.select(*[F.col(f"`{src}`").cast(kind).alias(target) for target, src, kind in mapping])
