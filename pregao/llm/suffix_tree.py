"""Language-model scores of texts by a probabilistic suffix tree over characters.

Texts are read as lower-case words, each with a space after it, and an end sign. The tree holds
contexts of varying length: a longer context stays only if its distribution of next symbols differs
from that of its suffix by more than chance. Distributions are smoothed by those of shorter
contexts, and every symbol is scored in the longest context the tree holds. Symbols are UTF-8 bytes.

A word is drawn whole or spelled by the tree, one as often as the other; its probability is the
mean of both. Drawing whole words keeps a share for unseen ones, which the tree's spelling divides
among them, so the probabilities of all texts add up to one at most. Counts come from all training texts and are combined per task before they are
shuffled. Exact counts of all words also give the probability that a text has under words drawn one
by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.common import stored, table, text_slices, word_hashes

LONGEST_CONTEXT = 5
# A symbol after a context is kept if it was seen so often, however long the texts are.
LEAST_COUNT = 2
# Contexts up to this length, which the alphabet bounds, are sent to every task. Longer ones are
# grown in parts of about so many codes, each with all contexts that end in the same symbols.
SHARED_CONTEXT, PART_CODES = 2, 400_000
# Codes that make up this share of all are looked up in place, the others by a join.
FREQUENT_CODES = 5e-8
# Weight of the shorter context's distribution, in symbols seen.
PRIOR = 4.0
# Words that make up this share of all are looked up in place, the others by a join.
FREQUENT_SHARE = 2e-7
HELD_COUNTS = 1_200_000
REMEMBERED = 1 << 21
# Text bytes handled at once: codes take eight bytes a symbol, several times over.
PIECE_BYTES = 1 << 19

_LOWER = np.array([b + 32 * (65 <= b < 91) for b in range(256)], np.uint8)
END = np.uint8(10)
END_OF_TEXT = np.int64(-1)


class Tokens:
    """Words and ends of some texts, in order, spelled as symbols.

    ``row`` and ``key`` are given per token, ``first`` is the place of its first symbol. A code holds
    a symbol in its lowest byte and those before it above; before a text stand end signs.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        texts = len(offsets) - 1
        row, key, start, end = word_hashes(data, offsets)
        row = np.r_[row, np.arange(texts)]
        order = np.argsort(row, kind="stable")
        self.row = row[order]
        self.key = np.r_[key.view(np.int64), np.full(texts, END_OF_TEXT)][order]
        start = np.r_[start, np.zeros(texts, np.int64)][order]
        size = np.r_[end, np.zeros(texts, np.int64)][order] - start + 1
        self.first = np.cumsum(size) - size
        at = np.arange(size.sum()) - np.repeat(self.first, size)
        source = np.minimum(np.repeat(start, size) + at, max(0, len(data) - 1))
        letters = _LOWER[data[source]] if len(data) else np.zeros(len(at), np.uint8)
        text = np.where(at == np.repeat(size, size) - 1, np.repeat(np.where(self.key == END_OF_TEXT, END, 32), size), letters).astype(np.uint8)
        begin = self.first[np.searchsorted(self.row, np.arange(texts))] if texts else self.first
        place = np.arange(len(text)) - np.repeat(begin, np.diff(np.r_[begin, len(text)]))
        self.code = text.astype(np.uint64)
        for k in range(1, LONGEST_CONTEXT + 1):
            before = np.full(len(text), END, np.uint64)
            before[k:] = text[:-k]
            before[place < k] = END
            self.code |= before << np.uint64(8 * k)


class Tally:
    """Counts of 64-bit keys, merged as they come."""

    def __init__(self) -> None:
        self.keys, self.counts, self.waiting, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

    def add(self, keys: np.ndarray, weight: int = 1) -> None:
        keys, counts = np.unique(keys.view(np.int64), return_counts=True)
        self.waiting.append((keys, counts * weight))
        self.size += len(self.waiting[-1][0])
        if self.size > HELD_COUNTS:
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *[k for k, _ in self.waiting]])
        counts = np.concatenate([self.counts, *[c for _, c in self.waiting]])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        self.waiting, self.size = [], 0

    def rows(self, kind: int) -> pa.RecordBatch:
        self.merge()
        out = pa.RecordBatch.from_arrays([pa.array(np.full(len(self.keys), kind, np.int32)), pa.array(self.keys),
                                          pa.array(self.counts)], ["kind", "key", "n"])
        self.keys, self.counts = self.keys[:0], self.counts[:0]
        return out


WORDS, SYMBOLS = 0, 1


def count(texts: DataFrame) -> DataFrame:
    """(kind, key, n): how often each word, the end of a text, and each code of symbols occurs.

    ``texts`` has the columns text and training. Codes found in other texts alone have a count of 0.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = [Tally(), Tally()]
        for batch in batches:
            for training in (True, False):
                for _, _, data, offsets in text_slices(batch.column(0).filter(pc.equal(batch.column(1), training)), PIECE_BYTES):
                    tokens = Tokens(data, offsets)
                    if training:
                        tallies[WORDS].add(tokens.key)
                    tallies[SYMBOLS].add(tokens.code, int(training))
                    for kind, tally in enumerate(tallies):
                        if len(tally.keys) > HELD_COUNTS:
                            yield tally.rows(kind)
        for kind, tally in enumerate(tallies):
            yield tally.rows(kind)

    return (texts.select("text", "training").mapInArrow(counted, "kind int, key long, n long")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys``, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class SuffixTree:
    """Contexts by length, each with its symbol counts, from codes and their counts by length."""

    def __init__(self, counts: dict[int, tuple[np.ndarray, np.ndarray]], total: int) -> None:
        codes, n = counts.get(0, (np.zeros(0, np.uint64), np.zeros(0)))
        self.root = np.ones(256)
        self.root[codes.astype(np.int64)] += n
        self.root /= self.root.sum()
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        self.grow(counts, total)

    def grow(self, counts: dict[int, tuple[np.ndarray, np.ndarray]], total: int) -> None:
        """Add the next longer contexts, as far as there are counts."""
        for length in range(len(self.levels) + 1, LONGEST_CONTEXT + 1):
            codes, n = counts.get(length, (np.zeros(0, np.uint64), np.zeros(0)))
            if not len(codes):
                break
            order = np.argsort(codes)
            codes, n = codes[order], n[order].astype(float)
            context = codes >> np.uint64(8)
            first = np.flatnonzero(np.r_[True, context[1:] != context[:-1]])
            seen, different = np.add.reduceat(n, first), np.diff(np.r_[first, len(codes)])
            share = n / np.repeat(seen, different)
            gain = np.add.reduceat(n * np.log(share / self.probability(codes)), first)
            kept = gain > 0.5 * different * np.log(max(2, total)) / 2
            pairs = np.repeat(kept, different)
            self.levels.append((context[first][kept], seen[kept], codes[pairs], n[pairs]))

    def probability(self, codes: np.ndarray) -> np.ndarray:
        """Of each code's symbol after the longest context of the tree that precedes it."""
        p = self.root[(codes & np.uint64(255)).astype(np.int64)]
        for length, (contexts, seen, pairs, n) in enumerate(self.levels, 1):
            code = codes & np.uint64((1 << 8 * (length + 1)) - 1)
            at, known = _find(contexts, code >> np.uint64(8))
            where = np.flatnonzero(known)
            pair, there = _find(pairs, code[where])
            got = np.where(there, n[pair] if len(n) else 0, 0)
            p[where] = (got + PRIOR * p[where]) / (seen[at[where]] + PRIOR)
        return p


def code_logs(codes: DataFrame) -> DataFrame:
    """(key, n, log): log10 of each code's probability by the tree of all counted codes (key, n).

    Codes with a count of 0 are scored but teach nothing.
    """
    total = codes.agg(F.sum("n")).first()[0] or 0
    lengths = F.explode(F.sequence(F.lit(0), F.lit(SHARED_CONTEXT))).alias("length")
    ending = F.col("key").bitwiseAND((1 << 8 * (SHARED_CONTEXT + 1)) - 1)
    part = F.col("code").bitwiseAND(F.expr("shiftleft(1L, int(8 * (length + 1))) - 1"))
    rows = (codes.groupBy(ending.alias("code")).agg(F.sum("n").alias("n")).select("code", "n", lengths)
            .groupBy("length", part.alias("code")).agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT).toArrow())
    length, code, n = (rows[c].to_numpy() for c in ("length", "code", "n"))
    head = SuffixTree({k: (code[length == k].astype(np.uint64), n[length == k]) for k in range(SHARED_CONTEXT + 1)}, total)
    shared = codes.sparkSession.sparkContext.broadcast(head)

    def grown(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        tree, key, n = copy(shared.value), rows["key"].to_numpy().astype(np.uint64), rows["n"].to_numpy()
        tree.levels, counts = list(tree.levels), {}
        for length in range(SHARED_CONTEXT + 1, LONGEST_CONTEXT + 1):
            found, back = np.unique(key & np.uint64((1 << 8 * (length + 1)) - 1), return_inverse=True)
            seen = np.bincount(back, n, minlength=len(found))
            counts[length] = found[seen >= LEAST_COUNT], seen[seen >= LEAST_COUNT]
        tree.grow(counts, total)
        return pa.table({"key": rows["key"], "n": rows["n"], "log": np.log10(tree.probability(key)).astype(np.float32)})

    parts = codes.count() // PART_CODES + 1
    context = F.shiftright("key", 8).bitwiseAND((1 << 8 * (SHARED_CONTEXT + 1)) - 1)
    return (codes.select("key", "n", F.pmod(F.xxhash64(context), F.lit(parts)).alias("part")).groupBy("part")
            .applyInArrow(grown, "key long, n long, log float"))


class Scorer:
    """Log10 probabilities of codes, remembered in a table of fixed size; NaN for codes not held."""

    def __init__(self, keys: np.ndarray, logs: np.ndarray) -> None:
        self.held, self.held_logs = keys, logs
        self.codes, self.logs = np.full(REMEMBERED, 0, np.uint64), np.zeros(REMEMBERED, np.float64)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        slot = ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)).astype(np.int64)
        out, missing = self.logs[slot], np.flatnonzero(self.codes[slot] != codes)
        if len(missing):
            new, back = np.unique(codes[missing], return_inverse=True)
            at, there = _find(self.held, new.astype(np.int64))
            logs = np.full(len(new), np.nan)
            logs[there] = self.held_logs[at[there]]
            out[missing] = logs[back]
            slot = ((new * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)).astype(np.int64)
            slot, last = np.unique(slot, return_index=True)
            self.codes[slot], self.logs[slot] = new[last], logs[last]
        return out


def _mean(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Log10 of the mean of two probabilities given by their log10."""
    return np.logaddexp(a * np.log(10), b * np.log(10)) / np.log(10) - np.log10(2)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Per row of ``docs`` (id, text): score and base_score, n_tokens, n_known and train_tokens.

    Learns from the rows where ``training`` holds. Null and empty texts are an end sign alone. For
    base_score all unseen words count as one more word type. Repeated rows each give a row.
    """
    docs = docs.select("id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    # In order, keys take a third of the space.
    counts = stored(count(docs).sortWithinPartitions("kind", "key"))
    codes = counts.where(F.col("kind") == SYMBOLS).select("key", "n")
    logs = stored(code_logs(codes))
    often = F.col("n") >= max(LEAST_COUNT, FREQUENT_CODES * (codes.agg(F.sum("n")).first()[0] or 0))
    held = logs.where(often).select("key", "log").orderBy("key").toArrow()
    words = counts.where(F.col("kind") == WORDS).select("key", "n")
    total, types = (v or 0 for v in words.agg(F.sum("n"), F.count("*")).first())
    frequent = words.where(F.col("n") >= max(2, FREQUENT_SHARE * total)).orderBy("key").toArrow()
    scale = float(np.log10(total + types + 1))
    shared = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in (held["key"], held["log"], frequent["key"], frequent["n"])])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_logs, keys, n = shared.value
        scorer = Scorer(held, held_logs)
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1), PIECE_BYTES):
                size = last - first
                tokens = Tokens(data, offsets)
                row, word = tokens.row, tokens.key
                at, known = _find(keys, word)
                letters = scorer(tokens.code)
                missing = np.isnan(letters)
                spelled = np.add.reduceat(np.where(missing, 0, letters), tokens.first)
                left = np.add.reduceat(missing.astype(np.int64), tokens.first)
                known &= left == 0
                log = np.log10(n[at[known]] + 1.0) if len(n) else np.zeros(0)
                score = np.bincount(row[known], _mean(log - scale, spelled[known]), minlength=size).astype(float)
                logs = np.bincount(row[known], log, minlength=size).astype(float)
                rest, part = np.flatnonzero(~known & (left == 0)), np.flatnonzero(left)
                edges, part_edges = (np.searchsorted(row[x], np.arange(size + 1)).astype(np.int32) for x in (rest, part))
                rare_codes = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(left[part])].astype(np.int32)),
                                                      pa.array(tokens.code[missing].astype(np.int64)))
                numbers = pa.array(np.arange(number, number + len(part)))
                number += len(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(score), pa.array(np.bincount(row, minlength=size)),
                     pa.array(np.bincount(row[known], minlength=size)), pa.array(logs),
                     pa.ListArray.from_arrays(pa.array(edges), pa.StructArray.from_arrays(
                         [pa.array(word[rest]), pa.array(spelled[rest].astype(np.float32))], ["key", "spelled"])),
                     pa.ListArray.from_arrays(pa.array(part_edges), pa.StructArray.from_arrays(
                         [numbers, pa.array(word[part]), pa.array(spelled[part].astype(np.float32)), rare_codes],
                         ["number", "key", "spelled", "codes"]))],
                    ["id", "score", "n_tokens", "n_known", "logs", "rest", "part"])

    made = stored(docs.select("id", "text").mapInArrow(scored, "id long, score double, n_tokens long, n_known long, logs double, "
                               "rest array<struct<key:long,spelled:float>>, part array<struct<number:long,key:long,spelled:float,codes:array<long>>>")
                  .withColumn("row", F.monotonically_increasing_id()))
    log = F.log10(F.coalesce("n", F.lit(0)) + 1)
    spelled = F.col("spelled").cast("double")
    half = (F.when(F.col("n").isNull(), spelled + F.lit(float(np.log10((1 + 10 ** -scale) / 2))))
            .otherwise(F.log10((F.pow(F.lit(10.0), log - scale) + F.pow(F.lit(10.0), spelled)) / 2)))
    # Words with rare codes are spelled to the end first. Only their numbers travel with the codes.
    part = made.select("row", F.inline("part"))
    ends = (part.select("number", F.explode("codes").alias("code"))
            .join(logs.where(~often).select(F.col("key").alias("code"), "log"), "code").groupBy("number").agg(F.sum("log").alias("end")))
    part = part.drop("codes").join(ends, "number").select("row", "key", (F.col("spelled") + F.col("end")).cast("float").alias("spelled"))
    rest = made.select("row", F.inline("rest")).unionByName(part)
    rare = (rest.join(words, "key", "left").groupBy("row")
            .agg(F.sum(log).alias("more"), F.count("n").alias("found"), F.sum(half).alias("scored")))
    none = F.lit(0.0)
    return made.drop("rest", "part").join(rare, "row", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more", none) - F.col("n_tokens") * F.lit(scale)).alias("base_score"),
        (F.col("score") + F.coalesce("scored", none)).alias("score"))


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents by a tree grown from six in seven of them."""
    docs = table(spark, source_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    held_out = F.coalesce(F.crc32(F.col("id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs, ~held_out).select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "n_tokens", "n_known",
                                               "train_tokens", "base_score", "score")
