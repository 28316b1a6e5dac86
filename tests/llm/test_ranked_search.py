"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pregao.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(documents, items, best):
    bags = [(i, Counter(WORD.findall((t or "").translate(LOWER)))) for i, t in documents]
    bags = [(i, b, sum(b.values())) for i, b in bags if b]
    n, length = len(bags), sum(b[2] for b in bags)
    holding = Counter(w for _, b, _ in bags for w in b)
    out = []
    for item, texts in items.items():
        asked, scores = Counter(w for t in texts for w in WORD.findall((t or "").translate(LOWER))), []
        for i, bag, own in bags:
            m = 75 + 25 * own * n // length
            score = sum(uses * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 12 * m))
                        for w, uses in asked.items() if w in bag)
            scores += [(-score, i)] if score else []
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:best])]
    return sorted(out)


@pytest.fixture(scope="module")
def case(spark):
    """Made-up documents: many equal bags in another order of words, null, empty and very long texts."""
    rng, words = random.Random(8), ["Ab", "ab", "cé", "CÉ", "d1", "日本", "e", "f", "g", "rare"]
    documents = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 12])))) for i in range(150)]
    documents += [(i, "-".join(rng.sample(["x", "y", "ab"], 3))) for i in range(150, 260)]
    documents += [(300, None), (301, ""), (302, " .,"), (303, " ".join(rng.choices(words, k=60_000)))]
    items = {1: ["ab x y"], 2: ["rare, rare d1!"], 3: [None], 4: ["missing"], 5: ["日本 é", "g"]}
    table = spark.createDataFrame([(*d, 0, "z") for d in documents], "doc_id long, text string, id int, score string").repartition(4)
    asked = spark.createDataFrame([(i, t) for i, texts in items.items() for t in texts + texts[:1]], "item_id long, text string")
    return documents, items, table, asked


@pytest.mark.parametrize("best", [3, 20])
def test_equals_scoring_all_documents(case, best):
    documents, items, table, asked = case
    found = ranked_search.search(table, asked, best).collect()
    assert sorted(map(tuple, found)) == ranked(documents, items, best)


def test_blocks_and_steps_give_the_same(case, monkeypatch):
    documents, items, table, asked = case
    monkeypatch.setattr(ranked_search, "BLOCK_PAIRS", 4)
    monkeypatch.setattr(ranked_search, "SUMS", 2)
    assert sorted(map(tuple, ranked_search.search(table, asked).collect())) == ranked(documents, items, 20)


def test_no_documents_or_items(case):
    _, _, table, asked = case
    assert ranked_search.search(table.limit(0), asked).count() == 0
    assert ranked_search.search(table, asked.limit(0)).count() == 0
    assert ranked_search.search(table.withColumn("text", F.lit(None).cast("string")), asked).count() == 0
