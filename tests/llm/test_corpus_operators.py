"""Corpus operators on small made-up tables: brute force, exact round trips and held-out accuracy."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pregao.llm import (
    chat, fingerprints, main_text, mixing, near_copies, neighbours, packing, personal_data, suffix_tree, toxicity,
)
from pregao.llm.components import connected_components

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json") if "TOKENIZER_DIR" in os.environ else None
SYLLABLES = "ka lo mi ne ru ta so ve di pan tor sel".split()


def say(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: near and exact copies, repeated rows, null, empty and very long texts, extra columns."""
    rng = random.Random(1)
    rows = []
    for i in range(60):
        text = say(rng, rng.choice([1, 2, 30, 80, 200]))
        rows.append((i, text, f"s{i % 4}" if i % 7 else None))
    base = say(rng, 120).split()
    for i in range(60, 90):
        words = list(base)
        for _ in range(rng.randrange(0, 4)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words), "s1"))
    rows += [(90, None, "s0"), (91, "", None), (92, say(rng, 20_000), "s2"), rows[3], rows[3], (None, "no id here", "s1")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return frame.withColumn("size", F.lit("x")).withColumn("rank", F.lit(1)).withColumn("node", F.lit(None).cast("int")).cache()


@pytest.mark.skipif(TOKENIZER is None, reason="needs the tokenizer files")
def test_packing_holds_every_id_once(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = packing.pack_documents(docs, TOKENIZER, length=256).toPandas()
    want = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect() if r.doc_id != 3}
    for doc, own in pieces[pieces.doc_id.notna() & (pieces.doc_id != 3)].groupby("doc_id"):
        own, ids = own.sort_values("start"), np.array(want[doc], "<u4")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    by_place = pieces.sort_values(["sequence_id", "offset"])
    ends = by_place.groupby("sequence_id").length.cumsum()
    assert (ends - by_place.length == by_place.offset).all() and ends.max() <= 256
    assert (pieces[pieces.doc_id == 3].start == 0).sum() == 3


@pytest.mark.skipif(TOKENIZER is None, reason="needs the tokenizer files")
def test_ids_equal_the_tokenizer_on_odd_texts():
    from tokenizers import Tokenizer
    tokenizer, known = Tokenizer.from_file(TOKENIZER), packing.TokenBytes(TOKENIZER)
    for text in ["", " ", "a  b   c", " a b ", "it's 12,5 <|endoftext|> x", "é ü \n\n b\t c", "a\0b c", "日本 語　x"]:
        assert np.frombuffer(known.of(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_mixing_meets_targets_and_keeps_columns(docs):
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.groupBy("doc_id", "text").count().count() <= docs.count()
    sizes = docs.select(F.col("doc_id").alias("key"), "source", mixing.word_count(F.col("text")).alias("size"))
    plan = mixing.mix_plan(sizes).toPandas()
    targets = plan.drop_duplicates("source")
    assert targets.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    assert (targets.target <= 2 * targets.source_size + 1e-6).all() and plan.times.max() <= 2
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def linked_by_force(rows, words, percent):
    sets = []
    for row in rows:
        own = (row.text or "").lower().split()
        sets.append({tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                    group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
        break
    return [(r.doc_id, len(s), min(rows[k].doc_id for k in range(len(rows)) if group[k] == g)) for r, s, g in zip(rows, sets, group)]


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(docs, words, percent):
    named = docs.where("doc_id is not null")
    found = near_copies.near_copy_groups(named, words, percent).collect()
    want = linked_by_force(named.collect(), words, percent)
    assert sorted(tuple(r) for r in found) == sorted(want)
    kept = near_copies.keep_one_of_each(named, words, percent)
    assert kept.columns == named.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, _, c in want} and kept.count() == len({c for _, _, c in want})


def test_near_copies_of_frequent_ngrams_meet():
    """Sets whose n-grams are all frequent share an index entry whenever they are linked."""
    rng = np.random.default_rng(2)
    for size in (8, 20, 60, 400):
        base = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        for _ in range(30):
            a, b = (np.unique(np.r_[base[rng.random(size) > 0.03], rng.integers(0, 1 << 63, 1, dtype=np.uint64)]) for _ in "ab")
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 80 * (len(a) + len(b) - shared):
                entries = [near_copies.index_entries(x, np.full(len(x), 255, np.uint8), 80) for x in (a, b)]
                assert len(np.intersect1d(*entries))


def test_a_group_of_near_copies_proposes_one_pair_for_each_document():
    """Fifty made-up sets with equal sketches, all under one index entry."""
    n = 50
    same = {name: pa.array([0] * n, pa.int64()) for name in ("entry", "left", "right", "block")}
    rows = pa.RecordBatch.from_pydict(same | {"node": list(range(n)), "size": [100] * n, "component": list(range(n)),
                                              "sketch": [bytes(near_copies.SKETCH_BITS // 8)] * n})
    pairs = pa.Table.from_batches(near_copies._proposed(80, 1, before=True)(iter([rows])))
    assert sorted(pairs["b"].to_pylist()) == list(range(1, n))


def test_of_entries_with_the_same_sets_one_is_compared(spark):
    met = [(entry, node, place) for entry in (1, 2, 3) for place, node in enumerate((10, 20, 30))] + [(4, 10, 0), (4, 20, 1), (5, 20, 0), (5, 40, 1)]
    components = spark.createDataFrame([(10, 10), (20, 10)], "node long, component long")
    rows = near_copies._under_split_entries(spark.createDataFrame(met, "entry long, node long, place long"), components, 0).collect()
    assert sorted(r.node for r in rows) == [10, 20, 20, 30, 40]


def test_entries_with_nearly_the_same_sets_are_merged(spark):
    """Sixty entries over 40 sets, each lacking another set, make a few families that hold all pairs."""
    met = spark.createDataFrame([(entry, node) for entry in range(60) for node in range(40) if node != entry % 40], "entry long, node long")
    none = spark.createDataFrame([], "node long, component long")
    rows = near_copies._under_split_entries(met, none, 0).collect()
    families = {f: {r.node for r in rows if r.entry == f} for f in {r.entry for r in rows}}
    assert len(rows) <= 3 * 40 and all(any({a, b} <= f for f in families.values()) for a in range(40) for b in range(a))


def test_blocks_of_one_component_are_not_compared(spark, monkeypatch):
    """Every pair of sets from different components shares a pair of blocks; the largest component adds none of its own."""
    monkeypatch.setattr(near_copies, "BLOCK", 10)
    for linked, apart in ((200, 5), (30, 25), (4, 3)):
        families = spark.createDataFrame([(1, n, 0 if n < linked else n) for n in range(1, linked + apart)],
                                         "entry long, node long, component long")
        rows = near_copies._in_block_pairs(families).collect()
        met = {(a.node, b.node) for a in rows for b in rows if a.node < b.node and (a.left, a.right) == (b.left, b.right)
               and (a.left == a.right or a.block != b.block)}
        assert {(a, b) for b in range(linked, linked + apart) for a in range(1, b)} <= met
        assert linked < 200 or len(rows) < 2 * linked


def test_components_of_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(1, 40)] + [(50, n) for n in range(60, 70)] + [(69, 45), (80, 80)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(n, 1) for n in range(1, 41)] + [(n, 45) for n in (45, 50, *range(60, 70))]
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_toxicity_learns_words_and_word_parts():
    """Made-up insults: one word, and a family of words that begin alike."""
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(600):
        words = say(rng, rng.randrange(5, 120)).split()
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(["blorgh", "zwick" + say(rng, 1)])
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    network = toxicity.train(pa.array(texts[:450]), np.array(labels[:450]))
    held = pa.array([*texts[450:], "", None])
    _, _, data, offsets = next(toxicity.text_slices(held))
    scores = network.scores(toxicity.Words(data, offsets), len(held))
    right = (scores[:150] >= 0.5) == np.array(labels[450:])
    assert right.mean() > 0.9 and scores[150:].tolist() == [0, 0]


def test_language_model_scores(docs):
    held_out = F.coalesce(F.col("id") % 5 == 0, F.lit(False))
    scored = suffix_tree.score_texts(docs.select(F.col("doc_id").alias("id"), "text"), ~held_out)
    rows = {r.id: r for r in scored.collect()}
    assert scored.count() == docs.count() and rows[90].n_tokens == rows[91].n_tokens == 1
    assert all(r.score < 0 and r.base_score < 0 for r in rows.values())
    assert rows[65].score > rows[65].base_score


def test_text_probabilities_add_up_to_one_at_most(spark, docs):
    """Learns the made-up documents and scores all texts of one or two syllables, seen and unseen, one row each."""
    learnt = docs.where("doc_id < 90").select((-F.col("doc_id") - 1).alias("id"), "text")
    words = [a + b for a in ["", *SYLLABLES, "q"] for b in [*SYLLABLES, *"abcdefghijklmnopqrstuvwxyz"]]
    texts = sorted({*words, *(f"{a} {b}" for a in words[:60] for b in words[:60]), "", "q" * 2000})
    asked = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    scores = [r.score for r in suffix_tree.score_texts(learnt.unionByName(asked), F.col("id") < 0).where("id >= 0").collect()]
    assert len(scores) == len(texts) and np.isfinite(scores).all() and 0 < np.power(10.0, scores).sum() <= 1


def test_base_scores_equal_plain_counts(docs):
    rows = docs.select("doc_id", "text").collect()
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()), None] for r in rows]
    counts = Counter(t for r, ts in zip(rows, tokens) if r.doc_id is not None and r.doc_id % 3 for t in ts)
    total, types = sum(counts.values()), len(counts)
    want = sorted((-1 if r.doc_id is None else r.doc_id, len(ts), sum(t in counts for t in ts), total,
                   sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in ts)) for r, ts in zip(rows, tokens))
    found = suffix_tree.score_texts(docs.select(F.col("doc_id").alias("id"), "text"), F.col("id") % 3 != 0).collect()
    got = sorted((-1 if r.id is None else r.id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found)
    assert [g[:4] for g in got] == [w[:4] for w in want] and np.allclose([g[4] for g in got], [w[4] for w in want])


def test_rare_contexts_stay_in_a_large_corpus(spark, monkeypatch):
    """After a rare context the next symbol is foretold, however many other symbols were counted."""
    def code(text):
        return int.from_bytes(text.encode(), "big")

    rare, common = [(code("qzxvwk"), 60)], [(code(a + b + "mnop"), 50_000_000) for a in "abcdefgh" for b in "abcdefgh"]
    for size in (400_000, 1):
        monkeypatch.setattr(suffix_tree, "PART_CODES", size)
        logs = {r.key: r.log for r in suffix_tree.code_logs(spark.createDataFrame(rare + common, "key long, n long")).collect()}
        assert logs[rare[0][0]] > np.log10(0.9) and len(logs) == 65


def test_language_model_scores_joined_by_shuffles(docs, monkeypatch):
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    scores = []
    for share in (0.0, 1e-3, 2.0):
        monkeypatch.setattr(suffix_tree, "FREQUENT_CODES", share)
        rows = suffix_tree.score_texts(texts, F.coalesce(F.col("id") % 5 != 0, F.lit(True))).collect()
        scores.append(np.array(sorted((-1 if r.id is None else r.id, r.n_tokens, r.n_known, r.base_score, r.score) for r in rows)))
    assert np.allclose(scores[0], scores[1], rtol=1e-5) and np.allclose(scores[0], scores[2], rtol=1e-5)


def test_fingerprints_and_block_tables(spark, docs):
    prints = fingerprints.fingerprint_texts(docs.where("doc_id is not null")).dropDuplicates(["id"]).collect()
    bits = {r.id: np.frombuffer(bytes(r.fingerprint), np.uint8) for r in prints}
    near = fingerprints.near_fingerprints(spark.createDataFrame(prints), 7).collect()
    apart = {(a.tobytes().hex().upper(), b.tobytes().hex().upper()): int(np.bitwise_count(a ^ b).sum())
             for a in bits.values() for b in bits.values()}
    assert {(r.a, r.b, r.distance) for r in near} == {(a, b, d) for (a, b), d in apart.items() if a < b and d <= 7}


def test_next_text_follows_by_id(docs):
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), "text").repartition(5)
    found = {r.id: r.next for r in fingerprints.compare_with_next(rows, lambda a, b: [b], "next string").collect()}
    texts = {r.id: r.text for r in rows.collect()}
    order = sorted(texts)
    assert found == {a: texts[b] for a, b in zip(order, [*order[1:], order[0]])}


def test_chat_round_trip():
    """Made-up turns that hold what looks like markup."""
    parts = [{"kind": "text", "text": r"a</turn> \l <image 0 3>"}, {"kind": "image", "reference": "u", "tokens": 3}, {"kind": "text", "text": None}]
    made = chat.format_turn("assis<tant", parts)
    assert made.attachments == [("image", "u", 3)] and made.text.count("</turn>") == 1 and made.loss == []
    assert list(chat.read_turns(made.text * 2)) == [("assis<tant", r"a</turn> \l <image 0 3><image 0 3>")] * 2


def test_loss_mask_holds_what_the_assistant_says():
    """Made-up parts: neighbouring texts share a range, placeholders and empty texts have none."""
    say = [{"kind": "text", "text": t} for t in ("a<b", r"\c", "")]
    made = chat.format_turn("assistant", [*say, {"kind": "image", "reference": "u", "tokens": 3}, say[0], say[2]])
    assert [chat.unescape(made.text[start:end]) for start, end in made.loss] == [r"a<b\c", "a<b"]
    assert chat.format_turn("user", say).loss == chat.format_turn("assistant", None).loss == []


def test_conversation_digests_equal_plain_ones(spark):
    """Made-up turns out of order, with nulls, markup, a very long text, a null turn and a repeated row."""
    rows = [(1, 2, "assistant", "x" * 300_000 + "</turn>"), (1, 1, "user", "é<turn assistant>"), (1, 3, "assistant", r"\l"),
            (2, None, None, None), (2, 0, "assistant", ""), (3, 0, "assistant", "same"), (3, 0, "assistant", "same")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = turns.withColumns({"parts": chat.text_parts(F.col("text")), "loss": F.lit(1), "formatted": F.lit("no")})
    found = {r.conv_id: r for r in chat.digest_conversations(chat.format_turns(turns)).collect()}
    for conversation in (1, 2, 3):
        own = sorted((r for r in rows if r[0] == conversation), key=lambda r: (r[1] is not None, r[1]))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learnt = "".join(text for _, _, role, text in own if role == "assistant")
        row = found[conversation]
        assert (row.n_turns, row.loss_chars) == (len(own), len(learnt))
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    assert chat.digest_conversations(chat.format_turns(turns.limit(0))).count() == 0


def test_personal_data_is_found_and_masked(spark):
    """Made-up identifiers: the word before known formats marks an unseen one."""
    rows = [(1, "passport: AB123456 ok"), (2, "passport: a@b.com"), (3, "passport: 10.0.0.1 passport: c@d.org"),
            (4, "code ZZ99999 now"), (5, None), (6, ""), (7, "é 4111 1111 1111 1111, 4111111111111112 999.1.1.1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r.id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert spans[1] == [("identifier", 10, 18)] and spans[4] == spans[5] == spans[6] == [] and spans[7] == [("card", 2, 21)]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[1] == "passport: <identifier> ok" and masked[5] is None and masked[4] == rows[3][1]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_white_space_between_word_and_value(spark):
    """Made-up identifiers: tabs, line breaks and long gaps after the word teach and find like a space."""
    rows = [(1, "passport:\nAB123456 ok"), (2, "passport:\ta@b.com"), (3, "passport:\r\n10.0.0.1"),
            (4, "passport:" + " \n" * 60 + "CD123456"), (5, "passport:\fc@d.org")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[1] == "passport:\n<identifier> ok" and masked[4].endswith("\n<identifier>")


def test_identifiers_of_any_length_and_case(spark):
    """Made-up identifiers: a long account number, a lower-case key and a very long one."""
    values = ["MT" + "84" * 16, "ab12-cd34-ef", "k0" * 5000, "a@b.com", "10.0.0.1", "c@d.org", "e@f.org"]
    docs = spark.createDataFrame([(i, f"account: {v}, ok") for i, v in enumerate(values)], "doc_id long, text string")
    found = {r.id: [s.value for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found == {i: [v] for i, v in enumerate(values)}


def spans_by_hand(text):
    """Spans of the known formats, found by a plain reading of each."""
    def card(value):
        digits = [int(c) for c in re.sub("[^0-9]", "", value)][::-1]
        doubled = sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
        return 16 <= len(digits) <= 19 and (sum(digits[::2]) + doubled) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", card),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(re.sub("[^0-9]", "", v)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in kinds.items()
            for m in re.finditer(pattern, text) if valid(m[0])]


def test_known_formats_equal_a_plain_search(spark):
    """Made-up texts of random pieces of identifiers, up to thousands of matches in one text."""
    rng = random.Random(4)
    pieces = ["a@b.com", "x.y@", "10.0.0.1", "999.1.1.1", "4111 1111 1111 1111", "4111111111111112", "+49 (30) 123-456", "+1", ".", "@",
              " ", "\n", "é", "word", "7"]
    rows = [(i, "".join(rng.choices(pieces, k=size))) for i, size in enumerate([*range(60), 500, 6000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.select("doc_id", personal_data.known_spans(F.col("text")).alias("spans")).collect()
    for row in found:
        assert [(s.kind, s.start, s.end) for s in row.spans] == spans_by_hand(rows[row.doc_id][1])


def test_rare_patterns_are_trusted_in_large_tables(spark):
    """Made-up identifiers: three values after a rare word suffice beside 50,000 others."""
    rows = [(i, f"passport: {v} ok") for i, v in enumerate(["AB123456", "a@b.com", "10.0.0.1", "c@d.org"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(
        spark.range(10, 50_010).select(F.col("id").alias("doc_id"), F.format_string("order X%07d sent", "id").alias("text")))
    found = {r.id: [s.value for s in r.spans] for r in personal_data.find_personal_data(docs).where("size(spans) > 0").collect()}
    assert found == {i: [v] for i, v in enumerate(["AB123456", "a@b.com", "10.0.0.1", "c@d.org"])}
    masked = personal_data.mask_personal_data(docs)
    assert masked.where("doc_id = 0").first().text == "passport: <identifier> ok" and masked.count() == docs.count()


def test_personal_data_joined_by_shuffles(spark, monkeypatch):
    """Made-up identifiers: large tables of patterns and spans give what small ones give."""
    rows = [(i % 5, f"passport: {v} ok") for i, v in enumerate(["AB123456", "a@b.com", "10.0.0.1", "c@d.org", None, "AB123456"])]
    docs = spark.createDataFrame(rows, "key long, text string")
    small = [sorted(map(str, f.collect())) for f in (personal_data.find_personal_data(docs, "key"), personal_data.mask_personal_data(docs))]
    monkeypatch.setattr(personal_data, "BROADCAST_ROWS", -1)
    large = [sorted(map(str, f.collect())) for f in (personal_data.find_personal_data(docs, "key"), personal_data.mask_personal_data(docs))]
    assert small == large and sum("<identifier>" in r for r in large[1]) == 2


def test_main_text_of_unseen_layouts():
    rng, field = random.Random(99), main_text.default_field()
    exact = 0
    for _ in range(100):
        blocks = main_text.leaf_blocks(main_text.made_up_page(rng))
        want = [b[0].replace("⁠", "") for b in blocks if "⁠" in b[0]]
        exact += field.main_blocks([(b[0].replace("⁠", ""), *b[1:]) for b in blocks]) == want
    assert exact >= 90
    assert field.main_blocks(main_text.leaf_blocks("")) == []


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    vectors = centres[rng.integers(0, 40, 3000)] + 0.4 * rng.standard_normal((3000, 16))
    vectors[:900] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0]), (7, vectors[7].tolist())]
    usable = neighbours.usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).cache()
    found = neighbours.nearest(usable, usable.where("id % 20 = 0"), 10).toPandas()
    hit = 0
    for query, own in found.groupby("query_id"):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        hit += len(set(np.lexsort((np.arange(3000), -score.round(9)))[:10]) & set(own.vec_id))
    assert usable.count() == 3000 and found.query_id.nunique() == 150 and hit >= 0.9 * 1500


def test_neighbour_search_bounds_vectors_and_queries_of_a_task(spark, monkeypatch):
    rng = np.random.default_rng(6)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((600, 8)))]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>").cache()
    whole = neighbours.nearest(vectors, vectors, 5).collect()
    for limit in ("VECTOR_BLOCK", "QUERY_BLOCK", "HELD_RESULTS"):
        monkeypatch.setattr(neighbours, limit, 100)
    assert sorted(neighbours.nearest(vectors, vectors, 5).collect()) == sorted(whole) and len(whole) == 3000
    for side in neighbours.deal(vectors.withColumn("part", F.lit(0).cast("long")), vectors.withColumn("parts", F.array(F.lit(0).cast("long")))):
        sizes = [r["count"] for r in side.groupBy("shelf", "block", "query_block").count().collect()]
        assert len(sizes) == 36 and max(sizes) < 200


@pytest.mark.skipif(TOKENIZER is None, reason="needs the tokenizer files")
def test_pipeline_from_documents_to_sequences(spark, scratch_dir):
    """Made-up documents with an insult, copies, an address, nulls and columns named like those of the stages."""
    rng = random.Random(12)
    rows = [(i, say(rng, 60) + (" you blorgh" if i % 6 == 0 else ""), f"s{i % 3}") for i in range(180)]
    rows += [(200 + i, rows[1][1], "s1") for i in range(5)] + [(300, None, None), (301, "", "s1"), (302, rows[2][1] + " mail a@b.com", "s2")]
    columns = {c: F.lit(7) for c in ("id", "node", "size", "score", "component", "hash", "length")}
    spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(columns).write.parquet(scratch_dir + "/documents.parquet")
    labels = [(i, int(i % 6 == 0)) for i in range(0, 180)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(scratch_dir + "/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir).toPandas()
    kept = set(packed.doc_id.dropna())
    assert not kept & {i for i in range(180) if i % 6 == 0} and not kept & set(range(200, 205))
    assert len(kept) > 100 and packed.groupby("sequence_id").length.sum().max() <= 1024


def test_stages_accept_an_empty_table(spark, docs):
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["toxicity", "near copies", "personal data", "source mix", "packing"]
    empty = docs.limit(0)
    assert near_copies.keep_one_of_each(empty).count() == 0
    assert personal_data.mask_personal_data(empty).count() == 0
