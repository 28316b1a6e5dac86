"""One small file per partition or report, written by the tasks straight into a mounted folder.

Spark's local file system starts a process for every folder and file it creates, to set their
permissions, and that outlasts the writing of a small file many times over. Tasks that reach the
target as a mounted folder create the files themselves. Other file systems have no such cost.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_STEM = "part-0"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Characters that partition folders hold as %XX.
ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as the tasks' own file functions take it, or None if only Spark's readers reach it."""
    if re.match(r"file:/", path):
        return re.sub(r"^file:/+", "/", path)
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"
    return path if path.startswith("/") and default.startswith("file:") else None


def holds_other_files(folder: str) -> bool:
    """Whether the first data file found below ``folder`` has a name that this module does not give."""
    for _, folders, names in os.walk(folder):
        folders[:] = [name for name in folders if name[0] not in "._"]
        for name in names:
            if name[0] not in "._":
                return not name.startswith(FILE_STEM + ".")
    return False


@contextmanager
def _placed(path: str):
    """A new file that appears at ``path`` once it is whole, in place of an older one."""
    folder, name = os.path.split(path)
    os.makedirs(folder, exist_ok=True)
    made = f"{folder}/.{name}.{uuid.uuid4().hex}"
    try:
        with open(made, "wb") as file:
            yield file
        os.replace(made, path)
    except BaseException:
        with suppress(FileNotFoundError):
            os.remove(made)
        raise


def _runs(batch: pa.RecordBatch, keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Key values and remaining columns of each stretch of rows with equal keys."""
    starts = np.zeros(batch.num_rows, dtype=bool)
    starts[:1] = True
    for key in keys:
        codes = batch.column(key).dictionary_encode().indices.to_numpy(zero_copy_only=False)
        starts[1:] |= codes[1:] != codes[:-1]
    rest = batch.select([name for name in batch.schema.names if name not in keys])
    for start, end in pairwise([*np.flatnonzero(starts).tolist(), batch.num_rows]):
        yield tuple(batch.column(key)[start].as_py() for key in keys), rest.slice(start, end - start)


def _save_parquet(file, pieces: Iterable[pa.RecordBatch]) -> None:
    pieces = iter(pieces)
    first = next(pieces)
    with pq.ParquetWriter(file, first.schema) as out:
        out.write_batch(first)
        for piece in pieces:
            out.write_batch(piece)


def _save_latin_1_lines(file, pieces: Iterable[pa.RecordBatch]) -> None:
    for piece in pieces:
        file.write("".join(f"{line or ''}\n" for line in piece.column(0).to_pylist()).encode("latin-1", "replace"))


def _write(df: DataFrame, folder: str, keys: list[str], order: list[str], suffix: str, save: Callable) -> None:
    """One file per distinct ``keys``, its rows sorted by ``order``; a file of the same keys is replaced."""
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = 0
        runs = (run for batch in batches if batch.num_rows for run in _runs(batch, keys))
        for values, group in groupby(runs, key=itemgetter(0)):
            place = "/".join(f"{key}={ESCAPED.sub(lambda c: f'%{ord(c[0]):02X}', value)}" for key, value in zip(keys, values))
            with _placed(f"{folder}/{place}/{FILE_STEM}{suffix}") as file:
                save(file, (rows for _, rows in group))
            files += 1
        yield pa.RecordBatch.from_pydict({"files": [files]})

    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = df.withColumns({key: F.coalesce(F.nullif(F.col(key).cast("string"), F.lit("")), F.lit(NO_VALUE)) for key in keys})
    (named.repartition(tasks, *keys).sortWithinPartitions(*keys, *order).select(*[c for c in df.columns if c in keys or c not in order])
     .mapInArrow(written, "files long").agg(F.sum("files")).collect())


def write_small_partitions(df: DataFrame, folder: str, keys: list[str]) -> None:
    """Write a Parquet file for each partition of ``df``, replacing those of the same keys and no others."""
    _write(df, folder, keys, [], ".parquet", _save_parquet)


def write_line_files(df: DataFrame, folder: str, keys: list[str], line: str, order: list[str]) -> None:
    """Write the Latin-1 text file of each ``keys`` from its lines, sorted by ``order`` and then by text."""
    ordered = df.select(*keys, *order, F.col(line).alias("_line"), F.col(line).alias("_text"))
    _write(ordered, folder, keys, [*order, "_line"], ".csv", _save_latin_1_lines)
