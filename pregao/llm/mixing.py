"""Mixing document sources to target weights by repeating documents.

Sizes are summed per source, each source gets a target by weight and from it a repetition rate,
and every document is taken floor(rate) times plus once more when a hash of its id falls below
the fraction. Built from DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.llm.common import cut, table

# Up to this many sources their rates are sent to every task; beyond, they are joined by shuffle.
BROADCAST_SOURCES = 100_000
# Seeds tried per source; the one whose extra copies come nearest the target is used.
SEEDS = 16


def word_count(text: Column) -> Column:
    """Runs of anything but space and the control characters 9 to 13; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code-point order, null last, take the weights in turn and divide ``share`` of all
    sizes by them. A target stops at ``most`` times its source's size and the excess goes to the
    others by weight. With sources ordered by the level at which they stop, the level that the
    rest reach is the first that lies below their own.
    """
    everything = Window.partitionBy()
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights)))
    weighed = (totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
               .withColumn("cap", F.col("source_size") * F.lit(float(most)))
               .withColumn("stops", F.col("cap") / F.col("weight"))
               .withColumn("goal", F.sum("source_size").over(everything) * F.lit(float(share))))
    rising = Window.orderBy("stops", F.col("source").asc_nulls_last())
    from_here = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = rising.rowsBetween(Window.unboundedPreceding, -1)
    levels = (weighed.withColumn("level", (F.col("goal") - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
                                 / F.sum("weight").over(from_here))
              .withColumn("reached", F.min(F.when(F.col("level") <= F.col("stops"), F.struct("stops", "source", "level")))
                          .over(everything)["level"]))
    target = F.when(F.col("reached").isNull(), F.col("cap")).otherwise(
        F.least("cap", F.col("reached") * F.col("weight")))
    return levels.select("source", "source_size", target.alias("target"))


def _draw(key: Column, seed: Column | int) -> Column:
    """A number in [0, 1) that depends on the key and the seed alone."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64(key, seed.cast("int")), 11) / F.lit(float(1 << 53))


def source_rates(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                 most: float = 2.0) -> DataFrame:
    """Per source: source_size, target, whole copies, the fraction of an extra one, and its seed.

    ``sizes`` has key, source and size per document. Sums are taken before anything is shuffled,
    so a source with most of the documents costs no more than another.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = cut(source_targets(totals, weights, share, most).withColumn("rate", rate)
                .select("source", "source_size", "target", F.floor("rate").alias("copies"),
                        (F.col("rate") - F.floor("rate")).alias("fraction")))
    drawn = [F.sum(F.when(_draw(F.col("key"), k) < F.col("fraction"), F.col("size")).otherwise(0)).alias(f"drawn{k}")
             for k in range(SEEDS)]
    extra = _with_rates(sizes, rates).groupBy("source").agg(F.first("fraction").alias("part"),
                                                            F.sum("size").alias("whole"), *drawn)
    miss = [F.struct(F.abs(F.col(f"drawn{k}") - F.col("part") * F.col("whole")).alias("miss"), F.lit(k).alias("seed"))
            for k in range(SEEDS)]
    seeds = extra.select("source", F.array_min(F.array(*miss))["seed"].alias("seed"))
    return cut(rates.alias("r").join(seeds.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
               .select("r.*", "s.seed"))


def _with_rates(sizes: DataFrame, rates: DataFrame) -> DataFrame:
    small = rates.withColumnRenamed("source", "rated")
    small = F.broadcast(small) if small.count() <= BROADCAST_SOURCES else small
    return sizes.join(small, F.col("source").eqNullSafe(F.col("rated"))).drop("rated")


def mix_plan(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
             most: float = 2.0) -> DataFrame:
    """Add source_size, target and ``times``, how often the mix takes the document, to ``sizes``."""
    rates = source_rates(sizes, weights, share, most)
    times = F.col("copies") + F.when(_draw(F.col("key"), F.col("seed")) < F.col("fraction"), 1).otherwise(0)
    return _with_rates(sizes, rates).withColumn("times", times).drop("copies", "fraction", "seed")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as its source's rate asks for, all columns kept.

    Null texts have size 0, null sources form one source, rows with equal ids share their draw, and
    an empty table stays empty. Columns of any name may be present.
    """
    key, source = F.col(id_column).cast("long"), F.col(source_column)
    sizes = cut(docs.select(key.alias("key"), source.alias("source"), word_count(F.col(text_column)).alias("size")))
    rates = source_rates(sizes, weights, share, most)
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), source.alias("source"))
    times = F.col("copies") + F.when(_draw(F.col("key"), F.col("seed")) < F.col("fraction"), 1).otherwise(0)
    repeated = _with_rates(rows, rates).withColumn("copy", F.explode(F.array_repeat(F.lit(0), times.cast("int"))))
    return repeated.select("row.*")


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of every document: weights 3, 1, 2 in turn, 150% of all words."""
    docs = table(spark, source_dir, "documents")
    sizes = cut(docs.select(F.col("doc_id").alias("key"), "source", word_count(F.col("text")).alias("size")))
    return mix_plan(sizes).select(F.col("key").alias("doc_id"), "size", "source_size", "target",
                                  (F.col("size") * F.col("times")).cast("long").alias("taken"))
