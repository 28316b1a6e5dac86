"""Approximate nearest neighbours by learned partitions.

A neighbour graph of a sample of the vectors is cut into partitions of equal size, so that most
neighbours share one. A small network learns which partitions hold a vector's neighbours. It assigns
every vector of the table to its most probable partition and sends a query to its several most
probable ones, where exact inner products decide. How many suffice is measured on the sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.llm.common import cut, table

# The index is learnt from at most this many vectors; all vectors are indexed.
SAMPLE = 8_000
VECTORS_IN_PARTITION, MOST_PARTITIONS = 1_000, 256
GRAPH_NEIGHBOURS, HIDDEN, EPOCHS, BATCH, RATE = 10, 128, 12, 256, 0.003
WANTED_RECALL = 0.97
# A task searches a shelf of neighbouring partitions and returns the best of all of them together.
PARTITIONS_ON_SHELF = 64
# About as many vectors of one shelf, and as many queries sent to it, meet in one task.
VECTOR_BLOCK, QUERY_BLOCK = 65_536, 4_096
# A task merges its partial results when it holds more than this.
HELD_RESULTS = 1 << 20


def _products(a: np.ndarray, b: np.ndarray, k: int) -> np.ndarray:
    """Per row of ``a`` the places of its ``k`` largest inner products in ``b``, itself left out if ``a`` is ``b``."""
    out = []
    for i in range(0, len(a), 512):
        near = a[i:i + 512] @ b.T
        if a is b:
            near[np.arange(len(near)), np.arange(i, i + len(near))] = -np.inf
        out.append(np.argpartition(-near, min(k, near.shape[1] - 1), axis=1)[:, :k])
    return np.concatenate(out)


def cut_graph(graph: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 8) -> np.ndarray:
    """Partition of each node of a neighbour graph, all of nearly equal size.

    Starts from repeated halving along the widest direction. Then nodes move to the partition that
    holds most of their neighbours, the most decided first, while it has room.
    """
    order, pieces = [np.arange(len(vectors))], 1
    while pieces < parts:
        largest = max(range(len(order)), key=lambda i: len(order[i]))
        nodes = order.pop(largest)
        centred = vectors[nodes] - vectors[nodes].mean(axis=0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        ranked = nodes[np.argsort(along, kind="stable")]
        order += [ranked[:len(ranked) // 2], ranked[len(ranked) // 2:]]
        pieces += 1
    part = np.zeros(len(vectors), np.int64)
    for i, nodes in enumerate(order):
        part[nodes] = i
    room = int(1.1 * max(len(vectors) / parts, max(map(len, order)))) + 1
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (np.repeat(np.arange(len(graph)), graph.shape[1]), part[graph.ravel()]), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(len(part)), best] - votes[np.arange(len(part)), part]
        size = np.bincount(part, minlength=parts)
        for node in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            if size[best[node]] < room:
                size[part[node]] -= 1
                size[best[node]] += 1
                part[node] = best[node]
    return part


class Router:
    """A network with one hidden layer that gives each vector a probability per partition."""

    def __init__(self, vectors: np.ndarray, targets: np.ndarray, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        sizes = (vectors.shape[1], HIDDEN, targets.shape[1])
        self.p = [rng.standard_normal((a, b)) * np.sqrt(2 / a) for a, b in zip(sizes, sizes[1:])] + [np.zeros(b) for b in sizes[1:]]
        self.scale = 1 / max(1e-12, float(np.sqrt((vectors ** 2).mean())))
        self.probes = 1
        moments, step = [(np.zeros_like(v), np.zeros_like(v)) for v in self.p], 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(vectors))
            for i in range(0, len(order), BATCH):
                x = vectors[order[i:i + BATCH]] * self.scale
                hidden = np.maximum(0, x @ self.p[0] + self.p[2])
                guess = hidden @ self.p[1] + self.p[3]
                guess = np.exp(guess - guess.max(axis=1, keepdims=True))
                error = (guess / guess.sum(axis=1, keepdims=True) - targets[order[i:i + BATCH]]) / len(x)
                back = (error @ self.p[1].T) * (hidden > 0)
                step += 1
                for value, slope, (mean, square) in zip(self.p, (x.T @ back, hidden.T @ error, back.sum(axis=0), error.sum(axis=0)), moments):
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope * slope - square)
                    value -= RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions of each vector, the most probable first."""
        hidden = np.maximum(0, vectors * self.scale @ self.p[0] + self.p[2])
        return np.argsort(-(hidden @ self.p[1] + self.p[3]), axis=1, kind="stable")


def learn(sample: np.ndarray, rows: int, k: int) -> Router | None:
    """A router for a table of ``rows`` vectors, or None if one partition is enough."""
    parts = min(MOST_PARTITIONS, rows // VECTORS_IN_PARTITION, len(sample) // 20)
    if parts < 2:
        return None
    sample = np.unique(sample, axis=0)
    if len(sample) < 20 * parts:
        return None
    graph = _products(sample, sample, GRAPH_NEIGHBOURS)
    part = cut_graph(graph, sample, parts)
    targets = np.zeros((len(sample), parts))
    np.add.at(targets, (np.repeat(np.arange(len(graph)), graph.shape[1]), part[graph.ravel()]), 0.5 / graph.shape[1])
    targets[np.arange(len(part)), part] += 0.5
    router = Router(sample, targets)
    asked = sample[np.random.default_rng(5).permutation(len(sample))[:500]]
    ranked, home = router.ranked(asked), router.ranked(sample)[:, 0]
    near = home[_products(asked, sample, min(k + 1, len(sample)))]
    place = np.argsort(ranked, axis=1)[np.arange(len(asked))[:, None], near]
    reached = [(place < n).mean() for n in range(1, parts + 1)]
    router.probes = 1 + int(np.argmax(np.array(reached) >= WANTED_RECALL))
    return router


def usable(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, vector) of the rows that can be compared, one per id.

    Vectors that are null, zero, of another length than most, or hold null or non-finite
    components take no part.
    """
    value = F.col(vector_column).cast("array<double>")
    bad = F.exists("vector", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    good = (vectors.select(F.col(id_column).cast("long").alias("id"), value.alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(~bad & F.exists("vector", lambda c: c != 0)))
    sizes = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    good = good.where(F.size("vector") == (sizes["size"] if sizes else 0))
    return good.groupBy("id").agg(F.min("vector").alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def deal(homes: DataFrame, routes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vectors and queries by (shelf, block, query_block), so that each pair of one shelf meets once.

    ``homes`` has id, vector and part, ``routes`` id, vector and the array parts. Both sides of a
    shelf are dealt into blocks of bounded size by a hash of the id.
    """
    def shelf(part: Column) -> Column:
        return F.floor(part / PARTITIONS_ON_SHELF)

    homes = homes.withColumn("shelf", shelf(F.col("part")))
    routes = routes.withColumn("shelf", F.explode(F.array_distinct(F.transform("parts", shelf))))
    blocks = (homes.groupBy("shelf").agg(F.ceil(F.count("*") / VECTOR_BLOCK).cast("long").alias("blocks"))
              .join(routes.groupBy("shelf").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("long").alias("query_blocks")), "shelf"))

    def dealt(rows: DataFrame, parts: str, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_blocks) - 1))
        return (rows.join(F.broadcast(blocks), "shelf").withColumn(own, F.pmod(F.xxhash64("id"), own_blocks))
                .withColumn(other, every).select("shelf", "block", "query_block", "id", "vector", parts))

    return (dealt(homes, "part", "block", "blocks", "query_block", "query_blocks"),
            dealt(routes, "parts", "query_block", "query_blocks", "block", "blocks"))


def _best(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """Of (query, id, score) the ``k`` of each query with the largest scores, ties to smaller ids."""
    query, ids, score = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((ids, -score, query))
    query = query[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], ids[order][kept], score[order][kept]


def _search(ids: np.ndarray, x: np.ndarray, own: np.ndarray, q: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(query, id, score) of the ``k`` best of the vectors ``x`` for each query; ``ids`` ascend."""
    # Equal vectors get their product from one row, so rounding can't part them.
    same, back = np.unique(x, axis=0, return_inverse=True)
    step = max(1, min(256, (1 << 22) // len(x)))
    for i in range(0, len(q), step):
        score = (q[i:i + step] @ same.T)[:, back.ravel()]
        score[own[i:i + step, None] == ids] = -np.inf
        top = np.argsort(-score, axis=1, kind="stable")[:, :k]
        exact = np.einsum("qkd,qd->qk", x[top], q[i:i + step])
        real = np.take_along_axis(score, top, axis=1) > -np.inf
        yield np.broadcast_to(own[i:i + step, None], top.shape)[real], ids[top][real], exact[real]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors found with the largest inner product to each query.

    Both frames have id and vector. A query's own id is no candidate, and ties go to the smaller
    id. Shelves of partitions are searched in blocks, so one that holds most vectors or is sent most
    queries is spread over tasks. An empty table gives no rows.
    """
    vectors = cut(vectors)
    rows = vectors.count()
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    router = learn(_matrix(sample["vector"]), rows, k)
    probes = router.probes if router else 1
    shared = vectors.sparkSession.sparkContext.broadcast(router)

    def routed(most: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ranked = shared.value.ranked(_matrix(batch.column(1)))[:, :most] if shared.value else np.zeros((len(batch), 1), np.int64)
                parts = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * ranked.shape[1]), pa.array(ranked.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], parts], ["id", "vector", "parts"])
        return run

    kind = "id long, vector array<double>, parts array<long>"
    homes = cut(vectors.mapInArrow(routed(1), kind).select("id", "vector", F.element_at("parts", 1).alias("part")))
    held, asked = deal(homes, cut(queries.mapInArrow(routed(probes), kind)))

    def searched(have: pa.Table, ask: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(have) and len(ask):
            have = have.sort_by([("part", "ascending"), ("id", "ascending")])
            ids, x, part = have["id"].to_numpy(), _matrix(have["vector"]), have["part"].to_numpy()
            own, q, sent = ask["id"].to_numpy(), _matrix(ask["vector"]), ask["parts"].combine_chunks()
            goes, row = sent.flatten().to_numpy(), np.repeat(np.arange(len(q)), sent.value_lengths().to_numpy())
            for one in np.unique(part):
                here, asks = slice(*np.searchsorted(part, [one, one + 1])), row[goes == one]
                for some in _search(ids[here], x[here], own[asks], q[asks], k):
                    found.append(some)
                    if sum(len(f[0]) for f in found[1:]) > HELD_RESULTS:
                        found = [_best(found, k)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), _best(found, k))))

    group = ("shelf", "block", "query_block")
    found = (held.groupBy(*group).cogroup(asked.groupBy(*group))
             .applyInArrow(searched, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id among all embeddings."""
    vectors = cut(usable(table(spark, source_dir, "embeddings")))
    return nearest(vectors, vectors.where("id % 20 = 0"))
