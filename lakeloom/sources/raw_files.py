"""Single files with names of their own: written from rows, or copied block by block.

Spark writes tables as folders of part files. Two jobs need real files instead: handing
a file on under its name, and landing files that are too large for a row. Both
work on any file system that Arrow can open, write beside the target first and then rename, so
a reader sees a whole file or none, and a task that runs again does no harm.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

BLOCK_BYTES = 8 << 20


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


# ---------------------------------------------------------------- files from rows


@dataclass
class Written(WriterCommitMessage):
    """(staged name, final path) of every file that a task wrote."""

    files: list[tuple[str, str]]


class NamedFileWriter(DataSourceWriter):
    """Tasks write into a folder of this run; the commit moves the files to their names.

    The folder is made once, here, and removed at the end. So a task that is still running when the job
    is given up can't write any more.
    """

    def __init__(self, target: str):
        self.target, self.staging = target.rstrip("/"), f"{target.rstrip('/')}/_writing-{uuid.uuid4().hex}"
        system, staging = open_file_system(self.staging)
        system.create_dir(staging)

    def write(self, iterator: Iterator) -> Written:
        written = []
        system, staging = open_file_system(self.staging)
        for row in iterator:
            path = row["path"]
            if not path or ".." in path.split("/") or path.startswith("/"):
                raise ValueError(f"not a path below the target folder: {path!r}")
            name = uuid.uuid4().hex
            with system.open_output_stream(f"{staging}/{name}") as out:
                out.write(row["content"] or b"")
            written.append((name, path))
        return Written(written)

    def commit(self, messages: list[Written | None]) -> None:
        system, staging = open_file_system(self.staging)
        _, target = open_file_system(self.target)
        for name, path in (file for message in messages if message for file in message.files):
            system.create_dir(f"{target}/{path}".rsplit("/", 1)[0])
            system.move(f"{staging}/{name}", f"{target}/{path}")
        self._clean_up(system, staging)

    def abort(self, messages: list[Written | None]) -> None:
        self._clean_up(*open_file_system(self.staging))

    def _clean_up(self, system: fs.FileSystem, staging: str) -> None:
        if system.get_file_info(staging).type == fs.FileType.Directory:
            system.delete_dir(staging)  # made by this run, with nothing but its own files


class NamedFiles(DataSource):
    """Write-only source: one file per row of (path, content), below the folder given to ``save``."""

    @classmethod
    def name(cls) -> str:
        return "named_files"

    def writer(self, schema, overwrite: bool) -> NamedFileWriter:
        return NamedFileWriter(self.options["path"])


def write_named_files(files: DataFrame, folder: str) -> None:
    """Write every row's ``content`` (null: an empty file) to its ``path`` below ``folder``, replacing earlier files
    of that name. If a task fails for good, no file is left behind or replaced."""
    files.sparkSession.dataSource.register(NamedFiles)
    files.select("path", "content").write.format("named_files").mode("append").save(folder)


# ---------------------------------------------------------------- large files


def digest_blocks(system: fs.FileSystem, path: str, copy_to: str | None = None) -> tuple[str, int]:
    """SHA-256 and size of a file read block by block, copying the blocks on the way if asked."""
    digest, size = hashlib.sha256(), 0
    with ExitStack() as opened:
        source = opened.enter_context(system.open_input_stream(path))
        sink = None
        if copy_to:
            place, target = open_file_system(copy_to)
            sink = opened.enter_context(place.open_output_stream(target))
        while block := source.read(BLOCK_BYTES):
            digest.update(block)
            size += len(block)
            if sink:
                sink.write(block)
    return digest.hexdigest(), size


def stored_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, uri, modification_time, size_bytes) of every file below ``folder``; nothing is read but
    the listing. Spark lists no empty files and none whose name starts with '_' or '.'."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    start = len(open_file_system(folder)[1].rstrip("/")) + 2
    relative = F.substr(F.regexp_replace("path", r"^\w+:/+(?=/)|^file:", ""), F.lit(start))
    return listed.select(
        relative.alias("path"), F.col("path").alias("uri"), F.col("modificationTime").alias("modification_time"), F.col("length").alias("size_bytes")
    )


def land_in_blocks(files: DataFrame, folder: str, tasks: int | None = None) -> DataFrame:
    """Copy files of any size byte for byte, verify each copy, and return one row per file.

    ``files`` has ``uri`` and ``landing_path``, the place below ``folder``. A task holds one block of a file at a time. The copy is
    read again before it gets its name; ``status`` is ``landed``, ``mismatch`` (no copy is kept) or ``failed``, with the error in
    ``error``. A file with the source's digest that is there already stays as it is.
    """

    def land(uri: str, landing_path: str) -> tuple:
        target, attempt = f"{folder.rstrip('/')}/{landing_path}", f"{folder.rstrip('/')}/_landing-{uuid.uuid4().hex}"
        try:
            system, source = open_file_system(uri)
            place, path = open_file_system(target)
            place.create_dir(path.rsplit("/", 1)[0])
            if place.get_file_info(path).type == fs.FileType.File:
                found, wanted = digest_blocks(place, path), digest_blocks(system, source)
                if found == wanted:
                    return uri, landing_path, wanted[1], wanted[0], "landed", None
            _, partial = open_file_system(attempt)
            wanted = digest_blocks(system, source, attempt)
            if digest_blocks(place, partial) != wanted:
                place.delete_file(partial)
                return uri, landing_path, wanted[1], wanted[0], "mismatch", None
            place.move(partial, path)
            return uri, landing_path, wanted[1], wanted[0], "landed", None
        except OSError as error:
            return uri, landing_path, None, None, "failed", str(error)

    columns = ["uri", "landing_path", "size_bytes", "checksum_sha256", "status", "error"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [land(*pair) for pair in zip(*(column.to_pylist() for column in batch.columns))]
            arrays = [pa.array(c, pa.int64() if n == "size_bytes" else pa.string()) for n, c in zip(columns, zip(*rows) if rows else [[]] * 6)]
            yield pa.RecordBatch.from_arrays(arrays, columns)

    spread = files.select("uri", "landing_path").repartition(tasks or 4 * files.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(run, "uri string, landing_path string, size_bytes long, checksum_sha256 string, status string, error string")
