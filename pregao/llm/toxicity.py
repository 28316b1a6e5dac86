"""Toxicity of texts by a bidirectional gated recurrent network over overlapping windows of words.

A word enters as its own embedding, if the training texts hold it often enough, and as the mean of
the embeddings of its character triples, which also covers words never seen. Hidden states of both
directions are pooled by attention. A text is as toxic as its worst window. The network is trained
in numpy on a bounded sample of labelled texts and then scores every window of every text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.common import PUNCTUATION, SLICE_BYTES, table, text_slices, word_hashes

# The network is fitted on at most this many labelled texts, chosen by a hash of their id.
TRAINING_TEXTS = 8_000
WINDOW, STRIDE = 32, 24
HIDDEN, WORD_SIZE, TRIPLE_SIZE, TRIPLE_BUCKETS = 12, 8, 8, 8192
LEAST_WORD_TEXTS = 5
# Rounds of training, and steps below which more rounds follow.
ROUNDS, LEAST_STEPS, BATCH, RATE = 3, 300, 64, 0.01
WINDOWS_AT_ONCE = 2048

_LOWER = np.array([b + 32 * (65 <= b < 91) for b in range(256)], np.uint32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


class Words:
    """Words of some texts: ``row`` and ``word`` per word, and per distinct word its hash and character triples."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        parts, first = [], 0
        while first < len(offsets) - 1:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
            at = offsets[first]
            row, hashes, start, end = word_hashes(data[at:offsets[last]], offsets[first:last + 1] - at, separators=PUNCTUATION)
            parts.append((row + first, hashes, start + at, end + at))
            first = last
        row, hashes, start, end = map(np.concatenate, zip(*parts or [word_hashes(data, offsets)]))
        del parts
        self.hash, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        start, size = start[first], end[first] - start[first]
        self.row, self.word = row.astype(np.int32), word.astype(np.int32)
        del row, hashes, word, end
        self.edge = np.r_[0, np.cumsum(size)]
        at = np.arange(self.edge[-1]) - np.repeat(self.edge[:-1], size)
        place, size = np.repeat(start, size) + at, np.repeat(size, size)
        letter = lambda where: _LOWER[data[np.clip(where, 0, max(0, len(data) - 1))]]
        before, after = np.where(at > 0, letter(place - 1), 0), np.where(at < size - 1, letter(place + 1), 0)
        code = (before * np.uint32(65599) + letter(place)) * np.uint32(65599) + after
        self.triple = ((code * np.uint32(2654435761)) >> np.uint32(19)).astype(np.int64) % TRIPLE_BUCKETS

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """(row, words) of overlapping windows; -1 fills up the last of a text."""
        if not len(self.row):
            return np.zeros(0, np.int64), np.zeros((0, WINDOW), np.int64)
        first = np.flatnonzero(np.r_[True, self.row[1:] != self.row[:-1]])
        size = np.diff(np.r_[first, len(self.row)])
        count = 1 + np.maximum(0, -(-(size - WINDOW) // STRIDE))
        begin = np.repeat(first, count) + STRIDE * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
        at = begin.astype(np.int32)[:, None] + np.arange(WINDOW, dtype=np.int32)
        outside = at >= np.repeat(first + size, count)[:, None]
        windows = self.word[np.minimum(at, np.int32(len(self.word) - 1), out=at)]
        windows[outside] = -1
        return self.row[begin], windows


class Network:
    """Parameters and passes of the network; ``vocabulary`` holds the sorted hashes of known words."""

    def __init__(self, vocabulary: np.ndarray, lean: np.ndarray, triple_lean: np.ndarray, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        wide = WORD_SIZE + TRIPLE_SIZE
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.vocabulary = vocabulary
        self.p = {"word": draw(len(vocabulary) + 1, WORD_SIZE) * 0, "triple": draw(TRIPLE_BUCKETS, TRIPLE_SIZE),
                  "attend": draw(2 * HIDDEN, 1), "out": draw(2 * HIDDEN, 1), "bias": np.full(1, -1, np.float32)}
        self.p["word"][1:, 0], self.p["triple"][:, 0] = lean, triple_lean
        for side in "fb":
            self.p |= {f"in_{side}": draw(wide, 3 * HIDDEN), f"own_{side}": draw(HIDDEN, 3 * HIDDEN),
                       f"shift_{side}": np.zeros(3 * HIDDEN, np.float32)}

    def inputs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Vocabulary number (0: unknown) and input vector of each distinct word."""
        place = np.searchsorted(self.vocabulary, words.hash)
        known = np.zeros(len(words.hash), bool)
        if len(self.vocabulary):
            place = np.minimum(place, len(self.vocabulary) - 1)
            known = self.vocabulary[place] == words.hash
        number = np.where(known, place + 1, 0)
        if not len(number):
            return number, np.zeros((0, WORD_SIZE + TRIPLE_SIZE), np.float32)
        triples = np.add.reduceat(self.p["triple"][words.triple], words.edge[:-1]) / np.diff(words.edge)[:, None]
        return number, np.concatenate([self.p["word"][number], triples], axis=1).astype(np.float32)

    def project(self, vectors: np.ndarray) -> list[np.ndarray]:
        """What each word adds to the gates of either direction; the last row is no word."""
        return [np.concatenate([vectors @ self.p[f"in_{side}"] + self.p[f"shift_{side}"],
                                np.zeros((1, 3 * HIDDEN), np.float32)]) for side in "fb"]

    def forward(self, projected: list[np.ndarray], windows: np.ndarray, keep: bool = False):
        """Logits of windows of projected words; with ``keep`` also what the backward pass needs."""
        real = windows >= 0
        length = max(1, int(real.any(axis=0).sum()))
        windows, real = windows[:, :length], real[:, :length]
        states = np.zeros((length, len(windows), 2 * HIDDEN), np.float32)
        kept: dict[str, list] = {"f": [], "b": []}
        for k, side in enumerate("fb"):
            h = np.zeros((len(windows), HIDDEN), np.float32)
            for t in range(length) if side == "f" else range(length - 1, -1, -1):
                given, own = projected[k][windows[:, t]], h @ self.p[f"own_{side}"]
                gates = _sigmoid(given[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])
                update, reset = gates[:, :HIDDEN] * real[:, t, None], gates[:, HIDDEN:]
                new = np.tanh(given[:, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
                if keep:
                    kept[side].append((t, h, own, update, reset, new))
                h = h + update * (new - h)
                states[t, :, k * HIDDEN:(k + 1) * HIDDEN] = h
        weight = np.where(real.T, (states @ self.p["attend"])[:, :, 0], np.float32(-1e9))
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        logit = (pooled @ self.p["out"])[:, 0] + self.p["bias"]
        return (logit, (windows, real, states, kept, weight, pooled)) if keep else logit

    def gradients(self, words: Words, number: np.ndarray, vectors: np.ndarray, kept: tuple, error: np.ndarray) -> dict:
        """Gradients of the loss for ``error``, its derivative by each logit."""
        windows, real, states, steps, weight, pooled = kept
        g = {name: np.zeros_like(value) for name, value in self.p.items() if name not in ("word", "triple")}
        g["out"], g["bias"] = pooled.T @ error[:, None], error.sum(keepdims=True)
        to_pooled = error[:, None] * self.p["out"][:, 0]
        to_states = weight[:, :, None] * to_pooled
        to_weight = np.einsum("tnh,nh->tn", states, to_pooled)
        to_weight = weight * (to_weight - (weight * to_weight).sum(axis=0))
        g["attend"] = np.einsum("tnh,tn->h", states, to_weight)[:, None]
        to_states = to_states + to_weight[:, :, None] * self.p["attend"][:, 0]
        to_vectors = np.zeros_like(vectors)
        for k, side in enumerate("fb"):
            to_h = np.zeros((len(windows), HIDDEN), np.float32)
            for t, h, own, update, reset, new in reversed(steps[side]):
                to_h = to_h + to_states[t, :, k * HIDDEN:(k + 1) * HIDDEN]
                to_new = to_h * update * (1 - new * new)
                gate = np.where(real[:, t, None], update, 0)
                to_update = to_h * (new - h) * gate * (1 - gate)
                to_reset = to_new * own[:, 2 * HIDDEN:] * reset * (1 - reset)
                to_given = np.concatenate([to_update, to_reset, to_new], axis=1)
                to_own = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
                g[f"own_{side}"] += h.T @ to_own
                g[f"shift_{side}"] += to_given.sum(axis=0)
                here = real[:, t]
                g[f"in_{side}"] += vectors[windows[here, t]].T @ to_given[here]
                np.add.at(to_vectors, windows[here, t], to_given[here] @ self.p[f"in_{side}"].T)
                to_h = to_h * (1 - update) + to_own @ self.p[f"own_{side}"].T
        used = np.flatnonzero(np.abs(to_vectors).sum(axis=1))
        g["word"], g["triple"] = np.zeros_like(self.p["word"]), np.zeros_like(self.p["triple"])
        np.add.at(g["word"], number[used], to_vectors[used, :WORD_SIZE])
        for w in used:
            a, b = words.edge[w], words.edge[w + 1]
            np.add.at(g["triple"], words.triple[a:b], to_vectors[w, WORD_SIZE:] / (b - a))
        return g

    def scores(self, words: Words, rows: int) -> np.ndarray:
        """Probability per text: that of its worst window; a text without words has 0."""
        row, windows = words.windows()
        logit = self.window_logits(words, windows)
        worst = np.full(rows, -np.inf)
        np.maximum.at(worst, row, logit)
        return np.where(np.isinf(worst), 0.0, 1 / (1 + np.exp(-np.clip(worst, -50, 50))))

    def window_logits(self, words: Words, windows: np.ndarray) -> np.ndarray:
        projected = self.project(self.inputs(words)[1])
        parts = [self.forward(projected, windows[i:i + WINDOWS_AT_ONCE]) for i in range(0, len(windows), WINDOWS_AT_ONCE)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)


def train(texts: pa.Array, labels: np.ndarray, rounds: int = ROUNDS, seed: int = 7) -> Network:
    """Fit a network. Only texts are labelled, so each round trains on the windows that score highest now.

    The first component of the embeddings starts at the log-odds of the word or triple between the labels.
    """
    rng = np.random.default_rng(seed)
    _, _, data, offsets = next(text_slices(texts, 1 << 62), (0, 0, np.zeros(0, np.uint8), np.zeros(1, np.int64)))
    words = Words(data, offsets)
    pairs = np.unique(words.row.astype(np.int64) * len(words.hash) + words.word) if len(words.row) else np.zeros(0, np.int64)
    of, toxic = pairs % max(1, len(words.hash)), labels[pairs // max(1, len(words.hash))] == 1
    bad = np.bincount(of[toxic], minlength=len(words.hash))
    good = np.bincount(of[~toxic], minlength=len(words.hash))
    lean = np.log((bad + 0.5) / (labels.sum() + 1)) - np.log((good + 0.5) / ((1 - labels).sum() + 1))
    often = bad + good >= LEAST_WORD_TEXTS
    parts = np.diff(words.edge)
    in_bad, in_good = (np.bincount(words.triple, np.repeat(n, parts), TRIPLE_BUCKETS) for n in (bad, good))
    triple_lean = np.log((in_bad + 1) / (in_bad.sum() + 1)) - np.log((in_good + 1) / (in_good.sum() + 1))
    net = Network(words.hash[often], lean[often].astype(np.float32) / 2, triple_lean.astype(np.float32), seed)
    row, windows = words.windows()
    if not len(windows) or labels.min() == labels.max():
        net.p["out"][:] = 0
        net.p["bias"][:] = 4 if len(labels) and labels.min() == 1 else -4
        return net
    strongest = np.where(windows >= 0, np.where(often, lean, 0)[windows], -9).max(axis=1)
    moments = {name: (np.zeros_like(v), np.zeros_like(v)) for name, v in net.p.items()}
    step = 0
    for done in range(max(rounds, min(12, -(-LEAST_STEPS * BATCH // len(labels))))):
        strongest = net.window_logits(words, windows) if done else strongest
        order = np.lexsort((-strongest, row))
        chosen = order[np.r_[True, row[order][1:] != row[order][:-1]]]
        calm = rng.choice(len(windows), min(len(windows), len(chosen) // 2), replace=False)
        calm = calm[labels[row[calm]] == 0]
        chosen = rng.permutation(np.r_[chosen, calm])
        for i in range(0, len(chosen), BATCH):
            batch = chosen[i:i + BATCH]
            number, vectors, small, local = _batch_words(net, words, windows[batch])
            logit, kept = net.forward(net.project(vectors), local, keep=True)
            error = (1 / (1 + np.exp(-logit)) - labels[row[batch]]).astype(np.float32) / len(batch)
            step += 1
            for name, slope in net.gradients(small, number, vectors, kept, error).items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                net.p[name] -= (RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return net


def _batch_words(net: Network, words: Words, windows: np.ndarray):
    """The distinct words of a few windows as a small ``Words``, and the windows in its numbers."""
    used, local = np.unique(windows, return_inverse=True)
    local = local.reshape(windows.shape) - int(used[0] < 0)
    used = used[used >= 0]
    small = Words.__new__(Words)
    size = np.diff(words.edge)[used]
    small.hash, small.edge = words.hash[used], np.r_[0, np.cumsum(size)]
    small.triple = words.triple[np.repeat(words.edge[used] - small.edge[:-1], size) + np.arange(small.edge[-1])]
    number, vectors = net.inputs(small)
    return number, vectors, small, local


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> Network:
    """Train on documents whose id has a label (0 or 1 in ``toxic``), at most ``most`` of them.

    Repeated ids count once, with the larger label. Without any labelled text nothing is toxic. One task
    trains on the texts, whose number is bounded, and only the network comes to the driver.
    """
    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.int32())])).combine_chunks()
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train(rows["text"], rows["toxic"].to_numpy()))])], ["network"])

    marked = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id").dropDuplicates(["doc_id"])
            .select("text", F.col("toxic").cast("int").alias("toxic"))
            .repartition(1).sortWithinPartitions(F.xxhash64("text"), "toxic").mapInArrow(fitted, "network binary").first())
    return pickle.loads(rows["network"]) if rows else train(pa.array([], pa.string()), np.zeros(0, np.int32))


def score_texts(docs: DataFrame, network: Network, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id and score (0 to 1). Null and empty texts score 0; all windows count."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                score = shared.value.scores(Words(data, offsets), last - first)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(score)], ["id", "score"])

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")
                       ).mapInArrow(scored, "id long, score double")


def keep_harmless(docs: DataFrame, network: Network, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns kept."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    at = docs.columns.index(text_column)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(at)):
                score = shared.value.scores(Words(data, offsets), last - first)
                yield batch.slice(first, last - first).filter(pa.array(score < threshold))

    return docs.mapInArrow(kept, docs.schema)


def training_part(id_column: str = "doc_id"):
    """Ids that may be learnt from: all but a fifth, chosen by checksum."""
    return F.crc32(F.col(id_column).cast("string")) % 5 != 0


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents, by a network that never saw the labels of the held-out fifth."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    scored = score_texts(docs, fit(docs, labels.where(training_part())))
    return scored.select(F.col("id").alias("doc_id"), (~training_part("id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
