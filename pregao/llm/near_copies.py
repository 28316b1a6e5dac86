"""Joining documents whose sets of word n-grams have a high Jaccard similarity, exactly.

Two linked sets share most n-grams, so it suffices to index a part of each set. N-grams fall into
two classes by how often they occur in all documents. A document with enough rare ones is indexed
by a prefix of single n-grams, the rarest first. One that consists of frequent n-grams, such as a member of a
large group of copies, has its prefix extended to the whole set and is indexed by combinations of
several frequent n-grams, so many that a linked document must agree in one of them. Documents that
meet under an index entry are compared by a parity sketch that never overestimates the difference,
and the rest are verified on the whole sets.

Members of one group need not all be compared. First each document meets others under two of its
entries only and is linked to the nearest before it, which joins most groups. Then all entries count,
but only where their documents still lie in different components. Copies meet under dozens of entries,
so entries with much the same documents are merged into one family, in which a pair is compared once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.common import cut, mix, shingle_hashes, stored, table, text_slices, word_hashes
from pregao.llm.components import connected_components

SKETCH_BITS = 512
# Cells of the table that orders n-grams by frequency: so many for each document, up to a bound that
# keeps the table, of one byte a cell, small. A cell of level 16 holds as many n-grams as the mean.
CELLS_PER_DOCUMENT, MOST_CELLS, CELLS_IN_ROW = 16, 1 << 24, 1 << 16
MEAN_LEVEL, FREQUENT_LEVEL, LEAST_MEAN = 16, 64, 8
# An index entry or family with more documents than this is compared in blocks of this size.
BLOCK = 1000
# Nearest partners that a document proposes in a family of index entries, by pass over them; in the last all of them.
PROPOSALS = (8, None)
ROWS_AT_ONCE = 1 << 17
FILTER_BITS = 1 << 24
BROADCAST_ROWS = 1_000_000


def _sets(batch_column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct n-gram hashes) of every row, whole texts."""
    for first, last, data, offsets in text_slices(batch_column):
        row, hashes, _, _ = word_hashes(data, offsets)
        row, grams = shingle_hashes(row, hashes, words)
        edges = np.searchsorted(row, np.arange(last - first + 1))
        for k in range(last - first):
            yield first + k, np.unique(grams[edges[k]:edges[k + 1]])


def _node(grams: np.ndarray) -> int:
    """A name for the set: equal sets have equal names."""
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _size_class(n: float) -> int:
    return int(np.floor(np.log2(max(n, 1)) * 4 + 1e-9))


def most_different(sizes: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Most n-grams in which two linked sets can differ, given the sum of their sizes."""
    return sizes - 2 * -(-percent * sizes // (100 + percent))


def index_entries(grams: np.ndarray, level: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of a set, at least one of which every linked set has too.

    ``level`` says how frequent each n-gram is; n-grams are ordered by it, then by hash. A linked
    set lacks at most ``spare`` of these n-grams, so the first ``spare`` + 1 suffice if rare. With fewer, all rare ones are indexed, and the frequent ones
    are dealt into more cells than two linked sets of this size can differ in, each cell's
    combination being one entry. Cells left empty count only where the others are too few.
    """
    n = len(grams)
    spare = n - -(-percent * n // 100)
    frequent = level > FREQUENT_LEVEL
    rare = grams[~frequent]
    if len(rare) > spare:
        order = (level[~frequent].astype(np.uint64) << np.uint64(56)) | (rare >> np.uint64(8))
        return rare[np.argsort(order, kind="stable")[:spare + 1]]
    out, common = [rare], mix(grams[frequent])
    for size in range(_size_class(n), _size_class(n * 100 / percent) + 1):
        largest = int(np.ceil(2 ** ((size + 1) / 4)))
        differ = most_different(2 * largest, percent) + 1
        cells = differ + 2 + differ // 8
        cell = (common % np.uint64(cells)).astype(np.int64)
        held = np.bincount(cell, minlength=cells)
        order = np.argsort(cell, kind="stable")
        sums = np.r_[np.uint64(0), np.cumsum(common[order])]
        ends = np.cumsum(held)
        entry = mix(sums[ends] - sums[ends - held] + mix(np.arange(cells, dtype=np.uint64) + np.uint64(size << 32)))
        out.append(entry[held > 0] if (held > 0).sum() > differ else entry)
    return np.unique(np.concatenate(out))


def _levels(docs: DataFrame, words: int) -> np.ndarray:
    """How frequent the n-grams of each cell are: counts over all documents, relative to their mean."""
    cells = CELLS_IN_ROW
    wanted = min(MOST_CELLS, CELLS_PER_DOCUMENT * docs.count())
    while cells < wanted:
        cells *= 2

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cells, np.uint32)
        for batch in batches:
            for _, grams in _sets(batch.column(0), words):
                np.add.at(counts, (grams % np.uint64(cells)).astype(np.int64), 1)
        # Most counts of a task are tiny, so they are sent compressed. Those beyond a byte are frequent either way.
        rows = np.minimum(counts, 255).astype(np.uint8).reshape(-1, CELLS_IN_ROW)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array([pa.compress(r, "zstd", asbytes=True) for r in rows])],
                                         ["part", "counts"])

    def relative(parts: pa.Table) -> pa.Table:
        total = np.zeros(CELLS_IN_ROW, np.int64)
        for c in parts["counts"]:
            total += np.frombuffer(pa.decompress(c.as_buffer(), CELLS_IN_ROW, "zstd"), np.uint8)
        level = np.minimum(255, total * MEAN_LEVEL / max(LEAST_MEAN, total.mean())).astype(np.uint8)
        return pa.table({"part": parts["part"][:1], "level": pa.array([level.tobytes()])})

    rows = (docs.select("text").mapInArrow(counted, "part long, counts binary")
            .groupBy("part").applyInArrow(relative, "part long, level binary").collect())
    parts = [bytes(r["level"]) for r in sorted(rows, key=lambda r: r["part"])]
    return np.frombuffer(b"".join(parts), np.uint8) if parts else np.zeros(cells, np.uint8)


def _described(docs: DataFrame, words: int) -> DataFrame:
    """Per document its id, set size and set name, and once per task and set its sketch."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            sizes, nodes, sketches = [], [], []
            for _, grams in _sets(batch.column(1), words):
                node = _node(grams)
                sizes.append(len(grams))
                nodes.append(node)
                if len(grams) and node not in seen:
                    seen.add(node)
                    sketches.append(np.packbits(np.bincount((grams >> np.uint64(40)).astype(np.int64) % SKETCH_BITS,
                                                            minlength=SKETCH_BITS) & 1).tobytes())
                else:
                    sketches.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(sketches, pa.binary())],
                ["id", "size", "node", "sketch"])

    return docs.select("id", "text").mapInArrow(described, "id long, size long, node long, sketch binary")


def _indexed(docs: DataFrame, words: int, percent: int, levels: np.ndarray) -> DataFrame:
    """(entry, size, node) for every index entry of every set, once per task and set.

    Sets are made anew for it: keeping the entries would take more room than the texts need time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def rows(entries: list[np.ndarray], sizes: list[int], nodes: list[int]) -> pa.RecordBatch:
        counts = [len(e) for e in entries]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, np.uint64), *entries]).view(np.int64)),
             pa.array(np.repeat(np.array(sizes, np.int64), counts)), pa.array(np.repeat(np.array(nodes, np.int64), counts))],
            ["entry", "size", "node"])

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, seen = shared.value, set()
        for batch in batches:
            entries, sizes, nodes, held = [], [], [], 0
            for _, grams in _sets(batch.column(0), words):
                node = _node(grams)
                if not len(grams) or node in seen:
                    continue
                seen.add(node)
                entries.append(index_entries(grams, levels[(grams % np.uint64(len(levels))).astype(np.int64)], percent))
                sizes.append(len(grams))
                nodes.append(node)
                held += len(entries[-1])
                if held > ROWS_AT_ONCE:
                    yield rows(entries, sizes, nodes)
                    entries, sizes, nodes, held = [], [], [], 0
            yield rows(entries, sizes, nodes)

    return docs.select("text").mapInArrow(indexed, "entry long, size long, node long")


def _meeting(percent: int):
    """Of rows sorted by (entry, size, node), one per node of those entries where sets of similar size meet.

    Linked sets differ little in size, so a set that neither neighbour in the order comes near has
    no partner there. Only one row is held back between batches.
    """
    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, near = None, False

        def rows(entry: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(entry), pa.array(node)], ["entry", "node"])

        for batch in batches:
            entry, size, node = (batch.column(k).to_numpy() for k in range(3))
            if held is not None:
                entry, size, node = (np.r_[h, c] for h, c in zip(held, (entry, size, node)))
            new = np.r_[True, (entry[1:] != entry[:-1]) | (node[1:] != node[:-1])] if len(entry) else np.zeros(0, bool)
            entry, size, node = entry[new], size[new], node[new]
            if not len(entry):
                continue
            joins = (entry[1:] == entry[:-1]) & (100 * size[:-1] >= percent * size[1:])
            keep = np.r_[near, joins] | np.r_[joins, False]
            held, near = (entry[-1:], size[-1:], node[-1:]), bool(keep[-1])
            keep[-1] = False
            yield rows(entry[keep], node[keep])
        if near:
            yield rows(held[0], held[2])

    return met


def _proposed(percent: int, most: int | None, before: bool = False):
    """Pairs under each index entry that may be linked and lie in different components.

    Rows come sorted by (entry, left, right), at most two blocks of them per group. Each document
    proposes its ``most`` nearest partners, with ``before`` only from those named before it: then
    one partner each suffices to join a whole group.
    """
    def nearest(pairs: np.ndarray) -> np.ndarray:
        if most is None or not len(pairs):
            return pairs
        keep = np.zeros(len(pairs), bool)
        for side in (1,) if before else (0, 1):
            order = np.lexsort((pairs[:, 1 - side], pairs[:, 2], pairs[:, side]))
            own = pairs[order, side]
            first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            at = np.arange(len(own)) - np.repeat(first, np.diff(np.r_[first, len(own)]))
            keep[order[at < most]] = True
        return pairs[keep]

    def compared(rows: pa.Table) -> pa.RecordBatch:
        key = mix(rows["entry"].to_numpy().view(np.uint64)) + rows["left"].to_numpy().astype(np.uint64) * np.uint64(65599) \
            + rows["right"].to_numpy().astype(np.uint64)
        node, size, component, block = (rows[c].to_numpy() for c in ("node", "size", "component", "block"))
        crossing = rows["left"].to_numpy() != rows["right"].to_numpy()
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)
        found, waiting, active, step = [np.zeros((0, 3), np.int64)], 0, np.arange(len(key)), 1
        while len(active):
            active = active[active + step < len(key)]
            active = active[key[active + step] == key[active]]
            for i in range(0, len(active), 1 << 17):
                a = active[i:i + (1 << 17)]
                b = a + step
                total = size[a] + size[b]
                near = (component[a] != component[b]) & (100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b]))
                near &= ~crossing[a] | (block[a] != block[b])
                a, b, total = a[near], b[near], total[near]
                apart = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64)
                near = apart <= most_different(total, percent)
                low, high = np.minimum(node[a], node[b])[near], np.maximum(node[a], node[b])[near]
                found.append(np.stack([low, high, apart[near]], axis=1))
                waiting += len(low)
                if waiting > 1 << 20:
                    found = [nearest(np.concatenate(found))]
                    waiting = 0
            step += 1
        pairs = nearest(np.unique(np.concatenate(found), axis=0))
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def proposed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]).combine_chunks() if held is not None else rows
            last = [rows[c][-1].as_py() for c in ("entry", "left", "right")] if len(rows) else None
            if last is None:
                continue
            same = np.ones(len(rows), bool)
            for c, v in zip(("entry", "left", "right"), last):
                same &= rows[c].to_numpy() == v
            begin = int(np.argmax(same))
            held = rows.slice(begin)
            if begin:
                yield compared(rows.slice(0, begin).combine_chunks())
        if held is not None and len(held):
            yield compared(held.combine_chunks())

    return proposed


def _whole_texts(docs: DataFrame, words: int, nodes: DataFrame) -> DataFrame:
    """(node, text) of the named sets, once per task, and of the few others that a bit table lets through.

    A text takes a fraction of the room of its n-grams.
    """
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            bits[batch.column(0).to_numpy() % FILTER_BITS] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()])], ["bits"])

    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in nodes.coalesce(4).mapInArrow(marked, "bits binary").toLocalIterator():
        bits |= np.frombuffer(bytes(r["bits"]), np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, seen = shared.value, set()
        for batch in batches:
            rows, nodes = [], []
            for row, grams in _sets(batch.column(0), words):
                node = _node(grams)
                place = node % FILTER_BITS
                if len(grams) and wanted[place >> 3] >> (7 - (place & 7)) & 1 and node not in seen:
                    seen.add(node)
                    rows.append(row)
                    nodes.append(node)
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), batch.column(0).take(pa.array(rows, pa.int64()))],
                                             ["node", "text"])

    return docs.select("text").mapInArrow(named, "node long, text string")


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for (_, x), (_, y) in zip(_sets(batch.column(2), words), _sets(batch.column(3), words)):
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Both joins read the texts by node, so they are shuffled once; later passes need few of them.
    asked = cut(pairs.select(F.col("a").alias("asked")).union(pairs.select("b")).distinct())
    if asked.count() <= BROADCAST_ROWS // 4:
        texts = texts.join(F.broadcast(asked), F.col("node") == F.col("asked"), "left_semi")
    texts = texts.dropDuplicates(["node"])
    left = pairs.join(texts, F.col("a") == F.col("node")).select("a", "b", F.col("text").alias("x"))
    both = left.join(texts, F.col("b") == F.col("node")).select("a", "b", "x", F.col("text").alias("y"))
    return both.mapInArrow(checked, "a long, b long")


def _under_two_entries(met: DataFrame) -> DataFrame:
    """Every node under its least and its greatest entry, dealt into blocks where many share one."""
    ends = met.groupBy("node").agg(F.min("entry").alias("least"), F.max("entry").alias("greatest"))
    own = ends.select("node", F.explode(F.array_distinct(F.array("least", "greatest"))).alias("entry"))
    blocks = own.groupBy("entry").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    return (own.join(blocks, "entry")
            .select("entry", "node", F.pmod(F.xxhash64("node", "entry"), "blocks").cast("int").alias("block")))


def _under_split_entries(met: DataFrame, components: DataFrame, more_than: int) -> DataFrame:
    """Nodes and components of entries with over ``more_than`` + 1 sets of different components, merged into families.

    A family is named by the least hash among the nodes of an entry. Two entries have the same least
    one with the probability that their nodes are the same, so copies are kept a few times instead
    of once for each entry they share, and entries with little in common stay apart.
    """
    placed = met.select("entry", "node").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = (placed.groupBy("entry").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"),
                                         F.min(F.xxhash64("node")).alias("family"))
             .where((F.col("x") != F.col("y")) & (F.col("n") > more_than + 1)).select("entry", "family"))
    return placed.join(split, "entry").select(F.col("family").alias("entry"), "node", "component").distinct()


def _in_block_pairs(families: DataFrame) -> DataFrame:
    """Each node of a family once for each pair of blocks in which it is compared.

    The largest component of a large family has blocks of its own, which need not be compared with one another.
    """
    sizes = (families.groupBy("entry", "component").count().groupBy("entry")
             .agg(F.max_by("component", "count").alias("largest"), F.max("count").alias("most"), F.sum("count").alias("n"))
             .select("entry", "largest", F.when(F.col("n") > BLOCK, F.ceil(F.col("most") / BLOCK)).otherwise(0).alias("own"),
                     F.when(F.col("n") > BLOCK, F.ceil((F.col("n") - F.col("most")) / BLOCK)).otherwise(1).alias("others")))
    dealt, within = F.xxhash64("node", "entry"), (F.col("own") > 0) & (F.col("component") == F.col("largest"))
    return (families.join(sizes, "entry")
            .withColumn("block", F.when(within, F.pmod(dealt, F.greatest("own", F.lit(1)))).otherwise(F.col("own") + F.pmod(dealt, "others")))
            .withColumn("other", F.explode(F.sequence(F.when(within, F.col("own")).otherwise(0), F.col("own") + F.col("others") - 1)))
            .select("entry", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
                    "node", "component", "block"))


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Per document: id, size of its set of word n-grams, and component, the smallest id linked to it.

    Two documents are linked when their sets overlap in at least ``percent`` % of their union; a
    component is all that links reach. A text with fewer words than an n-gram is one n-gram; null
    and empty texts have none and are linked with nothing. Repeated rows each give a row.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    described = cut(_described(docs, words))
    met = cut(_indexed(docs, words, percent, _levels(docs, words)).repartition("entry").sortWithinPartitions("entry", "size", "node")
              .mapInArrow(_meeting(percent), "entry long, node long"))
    nodes = cut(met.select("node").distinct())
    names = described.select("id", "size", "node")
    if not nodes.isEmpty():
        sketches = described.where("sketch is not null").select("node", "size", "sketch").join(nodes, "node", "left_semi")
        sketches = cut(sketches.dropDuplicates(["node"]))
        components = tried = texts = None
        done = 0
        for most in (1, *PROPOSALS):
            if components is None:
                rows = _under_two_entries(met).withColumns({"left": F.col("block"), "right": F.col("block"), "component": F.col("node")})
            else:
                met = cut(_under_split_entries(met, components, done))
                rows, done = _in_block_pairs(met), most
            rows = rows.join(sketches, "node").select("entry", "left", "right", "node", "size", "component", "block", "sketch")
            pairs = (rows.repartition("entry", "left", "right").sortWithinPartitions("entry", "left", "right")
                     .mapInArrow(_proposed(percent, most, components is None), "a long, b long").distinct())
            if tried is not None:  # pairs that failed before are proposed again, as they stay apart
                pairs = pairs.join(tried, ["a", "b"], "left_anti")
            pairs = cut(pairs)
            tried = pairs if tried is None else tried.union(pairs)
            if texts is None:
                texts = stored(_whole_texts(docs, words, nodes))
            found = cut(_verified(pairs, texts, words, percent))
            if components is None:
                components = connected_components(found)
            elif not found.isEmpty():
                components = connected_components(found.union(components.select("node", "component")))
        names = names.join(components, "node", "left")
    else:
        names = names.withColumn("component", F.lit(None).cast("long"))
    names = names.withColumn("group", F.when(F.col("size") > 0, F.coalesce("component", "node")))
    smallest = names.where("size > 0").groupBy("group").agg(F.min("id").alias("smallest"))
    return names.join(smallest, "group", "left").select("id", "size", F.coalesce("smallest", "id").alias("component"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """``docs`` with only the document of the smallest id left of every group of near copies.

    Rows that repeat an id with a text are dropped but for one. All columns are kept.
    """
    groups = cut(near_copy_groups(docs, words, percent, id_column, text_column))
    key = "id"
    while key.lower() in map(str.lower, docs.columns):
        key += "_"
    dropped = cut(groups.where("component <> id").select(F.col("id").alias(key)).distinct())
    small = F.broadcast(dropped) if dropped.count() <= BROADCAST_ROWS else dropped
    same = F.col(id_column).cast("long") == F.col(key)
    kept = docs.join(small, same, "left_anti")
    repeated = cut(groups.where("size > 0").groupBy(F.col("id").alias(key)).count().where("count > 1").select(key))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, same, "left_semi").dropDuplicates([id_column])
    return kept.join(repeated, same, "left_anti").unionByName(once)


def linked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of all documents linked by sharing 90% of their 3-word n-grams."""
    groups = near_copy_groups(table(spark, source_dir, "documents"), words=3, percent=90)
    return groups.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                         F.col("component").alias("component_id"))
