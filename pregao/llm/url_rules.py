"""Judging URLs by rules for hosts and paths, with a range join of sorted keys.

A rule names a host, which covers its subdomains, and the beginning of a path. Under the host's labels
in reverse order, followed by the path, everything that a rule covers is one interval, and the
intervals of two rules are nested or apart. Rules and URLs are sorted together by that key and swept in
order. Each start of a rule carries the stack of the rules that are active there, so a URL finds the
rules that hold for it on the stack last seen before it.

A URL is swept once per enclosing host that has rules: ``shop.example.org`` below ``org`` and below
``example.org``. Only distinct URLs are swept. They are dealt out by ranges of the key, which cut the
largest host into many parts, and each part starts with the stack that the one before it ended with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.llm.common import cut, table
from pregao.operators.sizing import broadcast_if_small

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["scope", "path"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of a URL; both are empty for null and for text without '://'."""
    after = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + F.lit(3), F.length(url)))
    part = lambda k: F.coalesce(F.regexp_extract(after, r"^([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Per start of a rule (scope, path): the rules active from there on, the innermost last.

    What encloses a rule begins at one of its path's shorter forms. Only lengths that rules of the
    same host have are looked up, each by an equality join.
    """
    own = (rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict")
           .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
           .select(F.array_join(_reversed_labels(F.col("host")), ".").alias("scope"), "path",
                   F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
                            F.concat("host", "path").alias("rule"), "verdict", "path").alias("active")))
    lengths = own.groupBy("scope").agg(F.collect_set(F.length("path")).alias("lengths"))
    shorter = F.filter("lengths", lambda n: n <= F.length("path"))
    inner = (own.join(lengths, "scope").select("scope", F.col("path").alias("start"), F.explode(shorter).alias("length"))
             .select("scope", "start", F.col("start").substr(F.lit(1), F.col("length")).alias("path")))
    return (inner.join(own, KEY).groupBy("scope", "start").agg(F.sort_array(F.collect_list("active")).alias("stack"))
            .withColumnRenamed("start", "path"))


def _swept(urls: DataFrame, stacks: DataFrame) -> DataFrame:
    """URLs (scope, path, host) with the stack that a sweep in the order of the keys holds at each."""
    starts = stacks.select(*KEY, F.lit(None).cast("string").alias("host"), "stack")
    events = urls.select(*KEY, "host", F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack")).unionByName(starts)
    # Null hosts sort first, so a rule starts before the URLs at the same key. The parts are written,
    # so that every later step sees the same ones.
    dealt = cut(events.repartitionByRange(*KEY, "host").withColumn("part", F.spark_partition_id()))
    seen = F.when(F.col("stack").isNotNull(), F.struct(*KEY, "stack"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (dealt.groupBy("part").agg(F.max(seen).alias("ended"))
               .select("part", F.last("ended", ignorenulls=True).over(before).alias("carried")))
    so_far = Window.partitionBy("part").orderBy(*KEY, "host").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (dealt.withColumn("open", F.last(seen, ignorenulls=True).over(so_far)).where("host is not null")
            .join(F.broadcast(carried), "part")
            .select(*KEY, "host", F.coalesce("open", "carried").alias("open")))


def judge_urls(urls: DataFrame, rules: DataFrame, id_column: str, url_column: str = "url",
               default: str = "allow") -> DataFrame:
    """Per row of ``urls``: its id, host, path, the longest rule that fits and that rule's verdict.

    ``rules`` has the columns host, path and verdict. A rule fits its host and all subdomains where
    the path starts with the rule's; the longest text wins, then the longer host. Of rules that are
    given twice, the greatest verdict counts ('block' over 'allow'). Rules with a null host or path
    fit nothing. Without a fitting rule, ``rule`` is null and the verdict is ``default``, as for null,
    empty and malformed URLs. Repeated rows each give a row; other columns are not read.
    """
    host, path = url_parts(F.col(url_column).cast("string"))
    parts = urls.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    rules = rules.where("host is not null and path is not null")
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0]
    if deepest is None:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    stacks = cut(rule_stacks(rules))
    labels = _reversed_labels(F.col("host"))
    levels = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest)))
    scoped = (parts.where("host <> ''").select("host", "path").distinct()
              .select("host", "path", F.explode(F.transform(levels, lambda n: F.array_join(F.slice(labels, 1, n), "."))).alias("scope"))
              .join(broadcast_if_small(stacks.select("scope").distinct()), "scope", "left_semi"))
    fitting = F.filter("open.stack", lambda r: F.col("path").startswith(r["path"]))
    found = (_swept(scoped, stacks).where(F.col("open.scope") == F.col("scope"))
             .select("host", "path", F.try_element_at(fitting, F.lit(-1)).alias("found"))
             .groupBy("host", "path").agg(F.max("found").alias("found")))
    return (parts.join(found, ["host", "path"], "left")
            .select("id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(default)).alias("verdict")))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """(verdict, host, path) tuples as a table of rules."""
    rows = [F.struct(*(F.lit(v).alias(n) for n, v in zip(("verdict", "host", "path"), rule))) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


# Whole top-level domains, and sections of sites by the beginning of their paths.
PAGE_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
              ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the URL of each page is allowed or blocked, and by which rule."""
    judged = judge_urls(table(spark, source_dir, "pages"), rule_table(spark, PAGE_RULES), "page_id")
    return judged.withColumnRenamed("id", "page_id")
