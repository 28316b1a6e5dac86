"""Ranked lexical search of items over all documents, scoring equal bags of words once.

Only words that some item asks for can score, so every document is restricted to them. What is left,
with the weight ``m`` that depends on the document's length, decides its score for every item.
Documents that agree in both form a class: they are brought together by a hash and told apart by the
whole bag. A class is scored once, and its members then follow each other by ascending id, so no more
of them than an item's best are ever needed.

Items are taken in blocks of bounded size. A block's words and the items they lead to are shared with
all tasks, and each block meets every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.llm.common import PUNCTUATION, cut, table, text_slices, word_hashes

# Pairs of an item and one of its words in a block; arrays of a task hold about as many values.
BLOCK_PAIRS = 1 << 21
# Sums of scores kept at once: documents in a step, times the items of the block.
SUMS = 1 << 21


def _words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, row of each word, word) by slices of whole texts."""
    for first, last, data, offsets in text_slices(column):
        row, word, _, _ = word_hashes(data, offsets, separators=PUNCTUATION)
        yield first, last, row, word


def _counted(row: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, word) in order, with how often each occurs."""
    order = np.lexsort((word, row))
    row, word = row[order], word[order]
    first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (word[1:] != word[:-1])]) if len(row) else np.zeros(0, np.int64)
    return row[first], word[first], np.diff(np.r_[first, len(row)])


def item_words(items: DataFrame) -> DataFrame:
    """(item, word, uses) of every item; texts that repeat under an id count once, others are joined."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, row, word in _words(batch.column(1)):
                row, word, uses = _counted(row, word)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + first)), pa.array(word.view(np.int64)),
                                                  pa.array(uses.astype(np.int64))], ["item", "word", "uses"])

    return (items.distinct().mapInArrow(listed, "item long, word long, uses long")
            .groupBy("item", "word").agg(F.sum("uses").alias("uses")))


class ItemBlock:
    """Sorted words of some items and, per word, the items that use it."""

    def __init__(self, pairs: pa.Table) -> None:
        word = pairs["word"].to_numpy().view(np.uint64)
        order = np.argsort(word, kind="stable")
        self.words, first = np.unique(word[order], return_index=True)
        self.first, self.held = first, np.diff(np.r_[first, len(word)])
        coded = pairs["item"].combine_chunks().dictionary_encode(null_encoding="encode")
        self.ids, self.item = coded.dictionary, coded.indices.to_numpy()[order].astype(np.int64)
        self.uses = pairs["uses"].to_numpy()[order]

    def scores(self, row: np.ndarray, word: np.ndarray, count: np.ndarray, m: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Scores (document, item) of documents given by their words' numbers and counts."""
        gain = weight[word] * ((1_000_000_000 * count) // (1000 * count + 12 * m[row]))
        held = self.held[word]
        at = np.arange(held.sum()) + np.repeat(self.first[word] - np.cumsum(held) + held, held)
        sums = np.zeros(len(m) * len(self.ids), np.int64)
        np.add.at(sums, np.repeat(row, held) * len(self.ids) + self.item[at], np.repeat(gain, held) * self.uses[at])
        return sums.reshape(len(m), len(self.ids))


def _restricted(docs: DataFrame, shared) -> DataFrame:
    """Per document: id, number of words, and its bag of the block's words (their numbers, then their counts)."""
    def restricted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value.words
        for batch in batches:
            for first, last, row, word in _words(batch.column(1)):
                length = np.bincount(row, minlength=last - first)
                place = np.minimum(np.searchsorted(vocabulary, word), len(vocabulary) - 1)
                known = vocabulary[place] == word
                row, word, count = _counted(row[known], place[known])
                edges = np.searchsorted(row, np.arange(last - first + 1))
                word, count = word.astype("<u4"), count.astype("<u4")
                bags = [word[a:b].tobytes() + count[a:b].tobytes() for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(length.astype(np.int64)), pa.array(bags, pa.binary())],
                                                 ["id", "length", "bag"])

    return docs.mapInArrow(restricted, "id long, length long, bag binary")


def _unpacked(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, word, count) of the bags of some documents."""
    parts = [np.frombuffer(b.as_buffer(), "<u4").reshape(2, -1) for b in bags]
    row = np.repeat(np.arange(len(parts)), [p.shape[1] for p in parts])
    word, count = np.concatenate(parts, axis=1).astype(np.int64) if parts else np.zeros((2, 0), np.int64)
    return row, word, count


def _holding(bags: DataFrame, size: int) -> np.ndarray:
    """In how many documents each word of the block occurs."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(_unpacked(batch.column(0))[1], minlength=size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["word", "documents"])

    rows = bags.select("bag").mapInArrow(counted, "word long, documents long").groupBy("word").agg(F.sum("documents").alias("n")).toArrow()
    out = np.zeros(size, np.int64)
    out[rows["word"].to_numpy()] = rows["n"].to_numpy()
    return out


def _best_classes(classes: DataFrame, shared, weight, best: int) -> DataFrame:
    """Per task and item the ``best`` classes: item, score, least id and members."""
    kind = classes.schema["members"].dataType.simpleString()

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = shared.value, None
        least = np.zeros(len(block.ids), np.int64)
        step = max(1, SUMS // len(block.ids))
        for batch in batches:
            row, word, count = _unpacked(batch.column(1))
            load = np.cumsum(np.bincount(row, block.held[word], len(batch)))
            first = 0
            while first < len(batch):
                room = load[first - 1] + BLOCK_PAIRS if first else BLOCK_PAIRS
                last = max(first + 1, min(first + step, int(np.searchsorted(load, room, "right"))))
                a, b = np.searchsorted(row, (first, last))
                m = batch.column(0)[first:last].to_numpy()
                sums = block.scores(row[a:b] - first, word[a:b], count[a:b], m, weight.value)
                doc, item = np.nonzero((sums > 0) & (sums >= least))
                found = pa.table({"item": item, "score": sums[doc, item], "first": batch.column(2).take(pa.array(doc + first)),
                                  "members": batch.column(3).take(pa.array(doc + first))})
                held = found if held is None else pa.concat_tables([held, found])
                order = held.sort_by([("item", "ascending"), ("score", "descending"), ("first", "ascending")])
                item = order["item"].to_numpy()
                start = np.searchsorted(item, item)
                held = order.filter(pa.array(np.arange(len(item)) - start < best)).combine_chunks()
                full = np.flatnonzero(np.bincount(held["item"].to_numpy(), minlength=len(least)) == best)
                worst = np.searchsorted(held["item"].to_numpy(), full, "right") - 1
                least[full] = held["score"].to_numpy()[worst]
                first = last
        if held is not None:
            held = held.set_column(0, "item", block.ids.take(held["item"].combine_chunks()))
            yield from held.to_batches()

    return classes.select("m", "bag", "first", "members").mapInArrow(ranked, f"item long, score long, first long, members {kind}")


def search(documents: DataFrame, items: DataFrame, best: int = 20, id_column: str = "doc_id", text_column: str = "text",
           item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Per item its ``best`` documents: item, rank (from 1), id and score, equal scores by ascending id.

    Words are runs of letters, digits and anything beyond ASCII, with A-Z as a-z. Fewer documents are
    listed where fewer score above 0. Null and empty texts hold no word and count nowhere. Repeated rows
    of documents are documents of their own; a null id ranks after others. Other columns are not read.
    """
    documents = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    items = items.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).cast("string").alias("text"))
    words = cut(item_words(items))
    blocks = -(-words.count() // BLOCK_PAIRS)
    parts = [_search_block(documents, words.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k).toArrow(), best) for k in range(blocks)]
    empty = documents.sparkSession.createDataFrame([], "item long, rank int, id long, score long")
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None], empty)


def _search_block(documents: DataFrame, pairs: pa.Table, best: int) -> DataFrame | None:
    if not len(pairs):
        return None
    context = documents.sparkSession.sparkContext
    block = ItemBlock(pairs)
    shared = context.broadcast(block)
    bags = cut(_restricted(documents, shared))
    n, length = bags.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    if not n:
        return None
    weight = [math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for d in _holding(bags, len(block.words)).tolist()]
    # Members beyond an item's best can't be listed, so they stay where they are.
    key = ["hash", "m", "bag"]
    members = (bags.where(F.length("bag") > 0)
               .select("id", "bag", F.expr(f"75 + (25 * length * {n}L) div {length}L").alias("m"))
               .withColumn("hash", F.xxhash64("m", "bag"))
               .withColumn("place", F.row_number().over(Window.partitionBy(*key).orderBy(F.col("id").asc_nulls_last())))
               .where(F.col("place") <= best))
    classes = members.groupBy(*key).agg(F.min("id").alias("first"), F.collect_list(F.struct("id")).alias("members"))
    ahead = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("first").asc_nulls_last())
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    return (_best_classes(classes, shared, context.broadcast(np.array(weight, np.int64)), best)
            .withColumn("rank", F.row_number().over(ahead)).where(F.col("rank") <= best)
            .select("item", "score", F.inline("members"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("item", "rank", "id", "score"))


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, out of all documents."""
    found = search(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
