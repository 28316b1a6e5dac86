"""SimHash fingerprints of texts, and all pairs of fingerprints within a Hamming radius.

Every distinct word votes on each bit of the fingerprint by its hash, with a weight by how often it
occurs and how long it is, so similar texts differ in few bits. To find all
fingerprints within a radius, bits are cut into more blocks than may differ; two such fingerprints
agree in whole blocks, and a table for each block, as key, brings them together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.llm.common import cut, mix, table, text_slices, word_hashes

BITS = 256
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32) * 2 - 1
_SALTS = mix(np.arange(1, BITS // 64 + 1, dtype=np.uint64))


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of ``BITS`` / 8 bytes per text, from all its words; texts without words have zeros.

    Hashes are counted by byte value before their bits vote, so a text costs one pass over its words.
    """
    out = np.zeros((len(texts), BITS // 8), np.uint8)
    for first, last, data, offsets in text_slices(texts):
        row, words, start, end = word_hashes(data, offsets)
        edges = np.searchsorted(row, np.arange(last - first + 1))
        for k in range(last - first):
            own = words[edges[k]:edges[k + 1]]
            if not len(own):
                continue
            size = np.minimum(end[edges[k]:edges[k + 1]] - start[edges[k]:edges[k + 1]], 12)
            terms, where, count = np.unique(own, return_index=True, return_counts=True)
            weight = np.sqrt(count) * size[where].astype(np.float64) ** 2
            hashes = mix(terms[:, None] ^ _SALTS).view(np.uint8).reshape(len(terms), BITS // 8)
            cells = hashes + np.arange(BITS // 8, dtype=np.int64) * 256
            held = np.bincount(cells.ravel(), np.repeat(weight, BITS // 8), minlength=BITS * 32)
            votes = held.reshape(BITS // 8, 256) @ _BITS_OF_BYTE
            out[first + k] = np.packbits(votes > 0, axis=1)[:, 0]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal fingerprints, 0 for those that differ in half of the bits or more, as unrelated texts do."""
    return np.maximum(0.0, 1 - 2 * np.bitwise_count(a ^ b).sum(axis=1) / BITS)


def fingerprint_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fingerprint) of every document; null texts count as empty."""
    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [p.tobytes() for p in fingerprints(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.binary())], ["id", "fingerprint"])

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")
                       ).mapInArrow(printed, "id long, fingerprint binary")


def near_fingerprints(prints: DataFrame, radius: int = 7) -> DataFrame:
    """Pairs (a, b, distance) of different fingerprints at most ``radius`` bits apart, each pair once.

    ``prints`` has id and fingerprint. Equal fingerprints are joined once; ids belong to them by
    a join on the fingerprint, so copies are never expanded into pairs.
    """
    blocks = radius + 1
    different = prints.select(F.hex("fingerprint").alias("print")).distinct()
    bits = F.array_join(F.transform(F.split("print", ""), lambda c: F.lpad(F.conv(c, 16, 2), 4, "0")), "")
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    keys = F.array(*[F.concat(F.lit(f"{k}:"), F.substring("bits", edges[k] + 1, edges[k + 1] - edges[k]))
                     for k in range(blocks)])
    tables = different.withColumn("bits", bits).select("print", F.explode(keys).alias("block"))
    left, right = tables.select("block", F.col("print").alias("a")), tables.select("block", F.col("print").alias("b"))
    words = [(F.conv(F.substring("a", 8 * k + 1, 8), 16, 10).cast("long"), F.conv(F.substring("b", 8 * k + 1, 8), 16, 10).cast("long"))
             for k in range(BITS // 32)]
    distance = sum((F.bit_count(x.bitwiseXOR(y)) for x, y in words), F.lit(0))
    return (left.join(right, "block").where("a < b").select("a", "b", distance.alias("distance"))
            .where(F.col("distance") <= radius).distinct())


def compare_with_next(docs: DataFrame, compare: Callable[[pa.Array, pa.Array], list[pa.Array]], schema: str) -> DataFrame:
    """id and the columns ``compare`` makes of each text and the next one by id; after the last comes the first.

    Rows are dealt by ranges of ids and sorted there, so tasks see their rows' successors. Only the
    last row of each range waits for the first of the range after it. Rows of equal ids follow each
    other by text. A single row is its own successor.
    """
    names = [part.split()[0] for part in schema.split(", ")]
    ends = ["first_id", "first_text", "last_id", "last_text"]
    dealt = docs.select("id", "text").repartitionByRange("id").sortWithinPartitions("id", "text")
    size = f"id long, {schema}, first_id long, first_text string, last_id long, last_text string, is_range boolean"

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = first = None
        for batch in batches:
            first = batch.slice(0, 1).to_pylist()[0] if first is None and len(batch) else first
            for at in range(0, len(batch), 1000):
                rows = pa.Table.from_batches([batch.slice(at, 1000)])
                rows = pa.concat_tables([held, rows]) if held is not None else rows
                n = len(rows) - 1
                held = rows.slice(n)
                if n:
                    text = rows["text"].combine_chunks()
                    made = [rows["id"].slice(0, n).combine_chunks(), *compare(text.slice(0, n), text.slice(1))]
                    yield pa.RecordBatch.from_arrays(
                        [*made, pa.nulls(n, pa.int64()), pa.nulls(n, pa.string()), pa.nulls(n, pa.int64()),
                         pa.nulls(n, pa.string()), pa.array([False] * n)], ["id", *names, *ends, "is_range"])
        if held is not None:
            last = held.to_pylist()[0]
            empty = [c.slice(0, 0) for c in compare(pa.array([""]), pa.array([""]))]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, pa.int64()), *[pa.nulls(1, c.type) for c in empty], pa.array([first["id"]], pa.int64()),
                 pa.array([first["text"]], pa.string()), pa.array([last["id"]], pa.int64()),
                 pa.array([last["text"]], pa.string()), pa.array([True])], ["id", *names, *ends, "is_range"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([batch.column(0), *compare(batch.column(1), batch.column(2))], ["id", *names])

    made = cut(dealt.mapInArrow(compared, size))
    order = Window.orderBy("first_id", "first_text")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.when(F.row_number().over(order) == F.count("*").over(whole), F.first("first_text").over(whole)).otherwise(
        F.lead("first_text").over(order))
    ranges = made.where("is_range").select(F.col("last_id").alias("id"), F.col("last_text").alias("text"),
                                           following.alias("next"))
    return made.where("not is_range").select("id", *names).unionByName(ranges.mapInArrow(joined, f"id long, {schema}"))


def compare_with_edit(texts: pa.Array, following: pa.Array) -> list[pa.Array]:
    """Fingerprints of texts, of the same with their second half taken from the next text, and their likeness."""
    texts = [t or "" for t in texts.to_pylist()]
    following = [t or "" for t in following.to_pylist()]
    edited = [t[:len(t) - len(t) // 2] + f[:len(t) // 2] for t, f in zip(texts, following)]
    chained = texts[1:] == following[:-1]
    own = fingerprints(pa.array([*texts, following[-1]] if chained else texts, pa.string()))
    after = own[1:] if chained else fingerprints(pa.array(following, pa.string()))
    own, changed = own[:len(texts)], fingerprints(pa.array(edited, pa.string()))
    return [pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited]),
            pa.array([p.tobytes().hex() for p in own]), pa.array([p.tobytes().hex() for p in changed]),
            pa.array(likeness(own, changed)), pa.array(likeness(own, after))]


def fingerprinted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how near those of a half-edited copy and of the next document are."""
    docs = table(spark, source_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return compare_with_next(docs, compare_with_edit, "n_chars long, edited_sha256 string, fingerprint string, "
                             "edited_fingerprint string, near_edited double, near_next double").withColumnRenamed("id", "doc_id")
