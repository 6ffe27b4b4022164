"""Shared pieces: task-side row batches, lineage cuts and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.session import ensure_checkpoint_dir, new_run_dir

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
}

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows and text bytes a task turns into Python objects at once.
SLICE_ROWS = 512
FLUSH_ROWS = 4096
FLUSH_BYTES = 4 << 20


def map_rows(df: DataFrame, fn: Callable[[Iterator[tuple]], Iterable[tuple]], schema: dict[str, str]) -> DataFrame:
    """Run ``fn`` over each partition's rows as a stream of tuples.

    ``fn`` gets an iterator over the partition and yields output tuples in the
    order of ``schema`` (column name to Spark type). Memory stays bounded: rows
    are decoded in small slices and results leave in batches limited by count
    and by the size of their strings. The session's limit for the batches that Spark
    sends is lowered to the same size, since each task holds several copies of one.
    """
    df.sparkSession.conf.set(BATCH_BYTES, str(FLUSH_BYTES))
    arrow = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in schema.items()])
    sized = [i for i, kind in enumerate(schema.values()) if kind in ("string", "binary") or kind.startswith("array")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                yield from zip(*(column.to_pylist() for column in part.columns), strict=True)

    def pack(out: list[tuple]) -> pa.RecordBatch:
        columns = zip(*out, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        size = 0
        for row in fn(rows(batches)):
            out.append(row)
            size += sum(len(row[i]) for i in sized if row[i] is not None)
            if len(out) >= FLUSH_ROWS or size >= FLUSH_BYTES:
                yield pack(out)
                out, size = [], 0
        if out:
            yield pack(out)
        pa.default_memory_pool().release_unused()  # the worker lives on, beside others of its executor

    return df.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in schema.items()))


class UnitCache(dict):
    """Results of ``compute`` per text unit, worked out when first asked for. The
    cache starts over when full, so its memory is bounded whatever the corpus holds."""

    def __init__(self, compute: Callable[[str], Any], limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, unit: str) -> Any:
        if len(self) >= self.limit:
            self.clear()
        found = self[unit] = self.compute(unit)
        return found


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: later steps
    neither recompute it nor depend on any one executor. The shuffle files behind
    it are of no more use then, so Spark is told to remove them right away."""
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage through the shared checkpoint folder (for small tables in loops)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links(a, b)``; the component is the
    smallest node reachable.

    Alternating large-star and small-star rounds: each node hooks its
    neighbours onto its smallest neighbour, found by a grouped minimum, so a
    node with very many links is pre-aggregated before the shuffle and never
    gathered. Rounds are logarithmic in the longest chain.
    """
    edges = checkpointed(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        parent = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(parent, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = checkpointed(
            small.where("a <> b").unionByName(parent.select("a", F.col("low").alias("b")))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.join(edges.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
