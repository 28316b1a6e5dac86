"""Helpers shared by the corpus operators: lineage cuts, table reads and vectorised word hashing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from pregao.session import shared_dir
from pregao.sources.tables import table_path

# Text bytes handled at once in a task; numpy temporaries take about thirty times as much, in every worker process.
SLICE_BYTES = 1 << 19

_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table of the input folder with the schema its files have."""
    return spark.read.parquet(table_path(source_dir, name))


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder now and go on from those files."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``cut``, for large tables: written as Parquet, several times smaller than a checkpoint.

    Column names must differ. Rows lose their partitioning. As with checkpoints, the files stay
    until the shared folder is cleared.
    """
    path = f"{shared_dir(df.sparkSession)}/stored-{uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a string column holding about ``limit`` bytes (one row at least).

    Yields (first row, row after the last, UTF-8 bytes, row offsets into them); null is empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _slice_powers(base: int) -> np.ndarray:
    out = np.full(2 * SLICE_BYTES, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; those that slices need are kept, longer texts make their own."""
    if n <= 2 * SLICE_BYTES:
        return _slice_powers(int(base))[:n]
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
# Bytes that separate words: white space, or anything in ASCII but letters and digits.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True,
                separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, 64-bit hash, first byte, byte after the last) of every word, in order.

    Words are runs of anything but separators and never cross rows. ``lower`` hashes A-Z as a-z.
    """
    if not len(data):
        return (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    up, down = _powers(_BASE, len(data) + 1), _powers(_INVERSE, len(data) + 1)
    inside = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    row = np.searchsorted(offsets, start, "right") - 1
    return row, hashes, start, end


def shingle_hashes(row: np.ndarray, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``size`` words; a row of fewer words gives one run of them all."""
    n = len(words)
    if not n:
        return row, words
    total = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        total[:n - k] += mix(words[k:] + np.uint64(k + 1)) * np.uint64(2 * k + 1)
    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
    count = np.diff(np.r_[first, n])
    left = np.repeat(first + count, count) - np.arange(n)
    for at, words_in_row in zip(first[count < size], count[count < size]):
        place = np.arange(words_in_row, dtype=np.uint64)
        terms = mix(words[at:at + words_in_row] + place + np.uint64(1)) * (place * np.uint64(2) + np.uint64(1))
        total[at] = terms.sum() + np.uint64(words_in_row)
        left[at] = size
    whole = left >= size
    return row[whole], mix(total[whole])
