"""Packing tokenised documents into fixed-length training sequences with little padding.

Documents become token ids, are cut into pieces no longer than a sequence, and the histogram of
piece lengths, which has one entry per length, is packed shortest-pack-first: lengths are placed
longest first, each into the packs that hold least so far, by updating counts of packing patterns
rather than single packs. Pieces then find their place by their rank among pieces of equal length.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.llm.common import cut, table

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 0
# Words whose ids a task remembers, so that frequent words are tokenised once.
REMEMBERED_WORDS = 500_000
# Pieces of one length that are ranked together; the rest of a length goes to other tasks.
PIECES_PER_RANKING = 1_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def load_encoding(path: str):
    """The byte-level BPE of a ``tokenizers`` JSON file as a tiktoken encoding with the same ids."""
    import tiktoken
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(shown[c] for c in token): i for token, i in stored["model"]["vocab"].items()
             if token not in special}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


class TokenBytes(dict):
    """Ids of a chunk of text as little-endian unsigned 32-bit integers, remembered per chunk."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.encoding = load_encoding(path)

    def __missing__(self, chunk: str) -> bytes:
        found = self.encoding.encode(chunk, allowed_special="all")
        ids = struct.pack(f"<{len(found)}I", *found)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[chunk] = ids
        return ids

    def of(self, text: str) -> bytes:
        """Ids of a whole text. No token crosses a single space before a word, so words are looked up alone."""
        if "  " in text or "\0" in text or text[:1] == " " or text[-1:] == " ":
            parts = re.split(r"(?<=\S)(?= \S)", text)
        else:
            parts = text.replace(" ", "\0 ").split("\0")
        return b"".join(map(self.__getitem__, parts)) if text else b""


def cut_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                  length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pieces of every document: its ids, an end id, cut every ``length`` ids.

    A null or empty text is a document of the end id alone. Columns: doc_id, start, length,
    ids_crc32 (of the piece's ids as little-endian unsigned 32-bit integers) and doc_tokens.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = TokenBytes(tokenizer_path)
        for batch in batches:
            out = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = known.of(text.as_py() or "") + end
                n = len(ids) // 4
                out += [(doc, at, min(length, n - at), zlib.crc32(ids[4 * at:4 * (at + length)]), n)
                        for at in range(0, n, length)]
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text")).mapInArrow(pieces, PIECES)


def packing_patterns(histogram: dict[int, int], length: int = SEQUENCE_LENGTH) -> list[tuple[list[int], int]]:
    """Patterns (piece lengths in a pack, number of such packs) that hold every piece of the histogram.

    Lengths are placed longest first. Each goes to the packs with most room, and to new packs
    only when none has room for it.
    """
    by_room: dict[int, list[tuple[list[int], int]]] = {}
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            room = max(by_room, default=-1)
            if room < size:
                each = min(length // size, left)
                by_room.setdefault(length - each * size, []).append(([size] * each, left // each))
                left %= each
                continue
            held, packs = by_room[room].pop()
            used = min(packs, left)
            if used < packs:
                by_room[room].append((held, packs - used))
            if not by_room[room]:
                del by_room[room]
            by_room.setdefault(room - size, []).append(([*held, size], used))
            left -= used
    return [pattern for room in sorted(by_room) for pattern in by_room[room]]


def slots(patterns: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """Per piece length, rows (first rank, first sequence, offset) in order of rank."""
    out: dict[int, list[tuple[int, int, int]]] = {}
    ranked: dict[int, int] = {}
    sequence = 0
    for held, packs in patterns:
        offset = 0
        for size in held:
            out.setdefault(size, []).append((ranked.get(size, 0), sequence, offset))
            ranked[size] = ranked.get(size, 0) + packs
            offset += size
        sequence += packs
    return {size: np.array(rows, np.int64) for size, rows in out.items()}


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add sequence_id and offset to pieces of at most ``length`` ids.

    Only the histogram of lengths reaches the driver. Equal rows are separate pieces; an empty
    table gives an empty result.
    """
    pieces = cut(pieces)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = slots(packing_patterns(histogram, length))
    groups = max(1, max(histogram.values(), default=0) // PIECES_PER_RANKING)
    share = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))
    shared = pieces.withColumn("share", share)
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (shared.groupBy("length", "share").count()
              .select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "start", "ids_crc32")
    ranked = (shared.withColumn("rank", F.row_number().over(within) - 1)
              .join(firsts, ["length", "share"])
              .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                      (F.col("rank") + F.col("first")).alias("rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = batch.column(2).to_numpy(), batch.column(5).to_numpy()
            sequence, offset = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
            for one in np.unique(size):
                here, rows = size == one, places[int(one)]
                at = rows[np.searchsorted(rows[:, 0], rank[here], "right") - 1]
                sequence[here], offset[here] = at[:, 1] + rank[here] - at[:, 0], at[:, 2]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             [*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Every document's pieces with the sequence and offset they are packed at."""
    return pack_pieces(cut_documents(docs, tokenizer_path, length=length), length)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 ids of the 50k byte-level tokenizer."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(table(spark, source_dir, "documents"), path)
