"""URL rules against a plain comparison of every URL with every rule."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from pregao.llm import url_rules

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/es/a"), ("allow", "example.org", "/es/ab"),
         ("block", "shop.example.org", ""), ("allow", "com", "/fr/"), ("block", "com", "/fr/"), ("block", "x-y.com", "/Fr/é")]


def judged(url, rules, default="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = host.translate(str.maketrans(url_rules.UPPER, url_rules.LOWER))
    fitting = [(len(h + p), len(h), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fitting, default=None)
    return host, path, best and best[2], best[3] if best else default


def test_every_url_equals_comparison_with_all_rules(spark):
    rng = random.Random(5)
    hosts = ["".join(p) for p in itertools.product(["", "a.", "shop.", "B."], ["example.org", "org", "x-y.com", "com", "net", "anorg", "org:80"])]
    paths = ["", "/", "/es", "/es/", "/es/a", "/es/abc", "/es/b#/es/a", "/fr/?q=/es/", "/Fr/é1", "/fr", "?/es/", "/es/\na"]
    urls = [f"http{rng.choice(['', 's'])}://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "no scheme/es/", "://", "http://", "http:///es/", "a://b://org/x", "http://" + "a." * 3000 + "org/" + "x" * 100_000, urls[5], urls[5]]
    rows = [(i if i % 50 else None, u, "x", "y") for i, u in enumerate(urls)]
    table = spark.createDataFrame(rows, "page_id long, url string, host string, rule string").repartition(5)
    found = [tuple(r) for r in url_rules.judge_urls(table, url_rules.rule_table(spark, RULES), "page_id").collect()]
    assert sorted(map(repr, found)) == sorted(repr((i, *judged(u, RULES))) for i, u, _, _ in rows)


def test_no_urls_and_no_rules(spark):
    rules = url_rules.rule_table(spark, RULES)
    one = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert url_rules.judge_urls(one.limit(0), rules, "page_id").count() == 0
    assert tuple(url_rules.judge_urls(one, rules.limit(0), "page_id", default="block").first()) == (1, "a.org", "/", None, "block")
    assert tuple(url_rules.judge_urls(one, rules.withColumn("host", F.lit(None).cast("string")), "page_id").first())[3:] == (None, "allow")


@pytest.mark.parametrize("parts", [1, 13])
def test_stacks_carry_over_between_parts(spark, parts):
    """Every part but the first begins inside a rule that started in an earlier one."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pages = spark.range(500).select(F.col("id").alias("page_id"), F.format_string("http://h%03d.org/es/%d", F.col("id") % 7, "id").alias("url"))
        rules = url_rules.rule_table(spark, [("block", "org", "/es/"), ("allow", "h003.org", "/es/1")])
        counts = {(r.rule, r.verdict): r["count"] for r in url_rules.judge_urls(pages, rules, "page_id").groupBy("rule", "verdict").count().collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    inner = sum(i % 7 == 3 and str(i).startswith("1") for i in range(500))
    assert counts == {("org/es/", "block"): 500 - inner, ("h003.org/es/1", "allow"): inner}
