"""Finding personal data in texts: known formats, and identifiers found by the words before them.

Email and IP addresses, card and phone numbers are matched by format. They also seed a bootstrap:
the word before a match is a lexical pattern, and patterns and matched values score each other over
a few passes of joins. A pattern after which nearly always personal data follows then marks other
identifier-like strings after it. Built from DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.common import cut, table

_LOCAL = "[A-Za-z0-9._%+-]"
# Formats in the order in which spans are listed. A run of characters is only entered at its start
# or where the last match ended, and never given back, so long runs take linear time.
FORMATS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IDENTIFIER = "identifier"
# Six or more letters, digits and hyphens, at least four of them digits, standing alone.
IDENTIFIER_FORMAT = (r"(?<![^\x20\x09-\x0D:=#(])(?=(?:[A-Za-z-]*+[0-9]){4})[A-Za-z0-9][A-Za-z0-9-]{5,}+"
                     r"(?<!-)(?!@)")
WHITE_CHARACTERS = " \t\n\v\f\r"
WHITE = r"[\x20\x09-\x0D]+"
# The lookbehind lets the search enter each word once, at its start.
LAST_WORD = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]++$"

# A pattern is trusted when at least this share of its occurrences is followed by personal data,
TRUSTED_SHARE = 0.5
# after this many different values, however many texts there are.
LEAST_VALUES = 3
PASSES = 3
# Tables of patterns and of spans with more rows than this are joined by a shuffle.
BROADCAST_ROWS = 100_000


def _ends(lengths: Column) -> Column:
    """Running sums of an array of lengths.

    An array that grows in a fold is copied for each element. So sums run within short blocks
    first, then over the blocks, which keeps the copies few for any number of elements.
    """
    def summed(values: Column) -> Column:
        size = F.size(values)
        step = F.ceil(F.pow(size, F.lit(1 / 3))).cast("int")
        none = F.array().cast("array<int>")

        def block(first: Column) -> Column:
            def add(held: Column, place: Column) -> Column:
                end = held["at"] + values[place]
                return F.struct(end.alias("at"), F.concat(held["ends"], F.array(end)).alias("ends"))

            return F.aggregate(F.sequence(first, F.least(first + step, size) - 1),
                               F.struct(F.lit(0).alias("at"), none.alias("ends")), add)

        def join(held: Column, one: Column) -> Column:
            moved = F.transform(one["ends"], lambda end: end + held["at"])
            return F.struct((held["at"] + one["at"]).alias("at"), F.concat(held["blocks"], F.array(moved)).alias("blocks"))

        blocks = F.transform(F.sequence(F.lit(0), size - 1, step), block)
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<int>>").alias("blocks"))
        return F.when(size > 0, F.flatten(F.aggregate(blocks, start, join)["blocks"])).otherwise(none)

    # The array of one element names the lengths, which would else be computed anew for each use.
    return F.transform(F.array(lengths), summed)[0]


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, value, before), in code points.

    ``before`` is the word before the match, lower-cased, however long it is. The gaps between
    matches are extracted with them, and their lengths add up to the positions.
    """
    with_gap = F.lit(rf"(?s)\G(.*?)({pattern})")
    pairs = F.arrays_zip(F.regexp_extract_all(text, with_gap, F.lit(1)).alias("gap"),
                         F.regexp_extract_all(text, with_gap, F.lit(2)).alias("value"))

    def placed(pair: Column, end: Column) -> Column:
        word = F.regexp_extract(F.rtrim(pair["gap"], F.lit(WHITE_CHARACTERS)), LAST_WORD, 0)
        return F.struct((end - F.length(pair["value"])).alias("start"), end.alias("end"),
                        pair["value"].alias("value"), F.lower(word).alias("before"))

    def all_placed(pairs: Column) -> Column:
        return F.zip_with(pairs, _ends(F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["value"]))), placed)

    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    return F.when(text.rlike(pattern), F.transform(F.array(pairs), all_placed)[0]).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, place, F.lit(1)).cast("int")
        doubled = (F.length(digits) - place) % 2 == 1
        return total + F.when(doubled, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


_VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"),
    "card": lambda value: F.when(F.length(_digits(value)).between(16, 19), _luhn(_digits(value))).otherwise(False),
    "phone": lambda value: F.length(_digits(value)).between(8, 15),
}


def _span(kind: str, match: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), *[match[c].alias(c) for c in ("start", "end", "value", "before")])


def known_spans(text: Column) -> Column:
    """Spans (kind, start, end, value, before) of the known formats, by kind, then start."""
    text = F.coalesce(text, F.lit(""))

    def of(kind: str) -> Column:
        valid = F.filter(_matches(text, FORMATS[kind]), lambda m: _VALID[kind](m["value"]))
        return F.transform(valid, lambda m: _span(kind, m))

    return F.concat(*map(of, FORMATS))


def identifier_spans(text: Column, known: Column) -> Column:
    """Identifier-like strings that touch no known span; whether they are personal data is open."""
    found = F.transform(_matches(F.coalesce(text, F.lit("")), IDENTIFIER_FORMAT), lambda m: _span(IDENTIFIER, m))
    return F.filter(found, lambda m: ~F.exists(known, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])))


def trusted_patterns(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """(pattern): the words after which personal data nearly always follows.

    ``texts`` has the column text, ``spans`` the arrays known and others of those texts. A value's
    score is 1 if its format is known, else that of its best pattern; a pattern's score is the sum
    of its values' scores over the number of times the word occurs in all texts.
    """
    links = spans.select(F.explode(F.concat("known", "others")).alias("s")).select(
        F.col("s.before").alias("pattern"), F.col("s.value").alias("value"),
        (F.col("s.kind") != IDENTIFIER).cast("double").alias("sure")).where("pattern <> ''")
    links = cut(links.groupBy("pattern", "value").agg(F.count("*").alias("n"), F.max("sure").alias("sure")))
    often = cut(links.groupBy("pattern").agg(F.count("*").alias("values"))
                .where(F.col("values") >= LEAST_VALUES).select("pattern"))
    words, total = texts.select(F.explode(F.split(F.lower("text"), WHITE)).alias("pattern")), F.count("*").alias("total")
    if often.count() <= BROADCAST_ROWS:
        totals = words.join(F.broadcast(often), "pattern").groupBy("pattern").agg(total)
    else:
        totals = words.groupBy("pattern").agg(total).join(often, "pattern")
    links = cut(links.join(totals, "pattern"))
    score = links.select("value", "sure").groupBy("value").agg(F.max("sure").alias("score"))
    for _ in range(PASSES):
        patterns = (links.join(score, "value").groupBy("pattern")
                    .agg(F.least(F.lit(1.0), F.sum(F.col("n") * F.col("score")) / F.first("total")).alias("trust"),
                         F.sum((F.col("score") > 0).cast("int")).alias("values")))
        patterns = cut(patterns.where((F.col("trust") >= TRUSTED_SHARE) & (F.col("values") >= LEAST_VALUES)))
        score = cut(links.join(patterns, "pattern", "left").groupBy("value")
                    .agg(F.greatest(F.max("sure"), F.coalesce(F.max("trust"), F.lit(0.0))).alias("score")))
    return patterns.select("pattern")


def trusted_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """(key, trusted): per key of ``spans`` its identifiers after trusted patterns, by start.

    ``texts`` and ``spans`` are as for the patterns. Keys without such identifiers have no row.
    """
    patterns = trusted_patterns(texts, spans)
    patterns = F.broadcast(patterns) if patterns.count() <= BROADCAST_ROWS else patterns
    found = cut(spans.select("key", F.explode("others").alias("span")).withColumn("pattern", F.col("span.before"))
                .join(patterns, "pattern").select("key", "span").distinct())
    by_key = found.groupBy("key").agg(F.array_sort(F.collect_list("span")).alias("trusted"))
    return F.broadcast(by_key) if found.count() <= BROADCAST_ROWS else by_key


def _all_spans(known: Column) -> Column:
    return F.when(F.col("trusted").isNull(), known).otherwise(F.concat(known, F.col("trusted")))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, ``known`` spans, and ``spans``, which adds identifiers after trusted patterns.

    Null and empty texts have no spans; repeated rows each give a row.
    """
    text = F.col(text_column)
    spans = cut(docs.select(F.col(id_column).alias("id"), text.alias("text"))
                .withColumn("known", known_spans(F.col("text")))
                .select("id", "known", identifier_spans(F.col("text"), F.col("known")).alias("others"))
                .withColumn("key", F.monotonically_increasing_id()))
    trusted = trusted_spans(docs.select(text.alias("text")), spans)
    return (spans.select("key", "id", "known").join(trusted, "key", "left")
            .select("id", "known", _all_spans(F.col("known")).alias("spans")))


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in the text replaced by its kind in angle brackets.

    Other columns stay as they are, and so do null texts. Overlapping spans are replaced as one.
    """
    texts = docs.select(F.col(text_column).alias("text"))
    learnt = cut(texts.withColumn("known", known_spans(F.col("text")))
                 .select(F.sha2("text", 256).alias("key"), "known",
                         identifier_spans(F.col("text"), F.col("known")).alias("others")))
    # Equal texts have equal spans, so the text itself is the key; a row number could change when it is read again.
    row = F.col("row")
    text = row[text_column]
    rows = docs.select(F.struct("*").alias("row")).withColumn("key", F.sha2(text, 256))
    rows = rows.join(trusted_spans(texts, learnt), "key", "left")
    known = known_spans(text)
    spans = F.array_sort(F.transform(_all_spans(known),
                                     lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                s["kind"].alias("kind"))))

    def add(held: Column, span: Column) -> Column:
        gap = F.substr(text, held["at"] + 1, F.greatest(F.lit(0), span["start"] - held["at"]))
        new = F.when(span["start"] >= held["at"], F.concat(held["out"], gap, F.lit("<"), span["kind"], F.lit(">")))
        return F.struct(F.greatest(held["at"], span["end"]).alias("at"), F.coalesce(new, held["out"]).alias("out"))

    masked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
                         lambda held: F.concat(held["out"], F.substr(text, held["at"] + 1)))
    masked = F.when(F.size(spans) > 0, masked).otherwise(text)
    return rows.select(*[masked.alias(c) if c == text_column else row[c].alias(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                  s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all documents: counts and digest of the known formats, and all spans."""
    found = find_personal_data(table(spark, source_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), *map(count, FORMATS),
                        F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
