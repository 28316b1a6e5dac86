"""Extracting the main text of web pages with a linear-chain conditional random field.

A page is read into leaf blocks: runs of text that no block-level tag interrupts. Each block is
described by the tags and class words around it and by its text, and the most likely sequence of
main and other blocks is found by Viterbi decoding. The field is trained on labelled pages that
this module makes up from common page layouts.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.common import table

_TOKENS = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|title|iframe)\b(?:"[^"]*"|'[^']*'|[^'">])*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)|([^<]+|<)""", re.I | re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag of the left closes an open one of the right, unless a container lies between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Elements that say what they hold; the innermost of these, or of those with a name, counts apart.
PARTS = set("article main aside nav header footer form".split())
CONTAINERS = set("ul ol dl table div section article aside nav main header footer".split())


def leaf_blocks(page: str) -> list[tuple[str, tuple[str, ...], int]]:
    """(text, features of the elements around it, characters in links) of every block with text.

    Character references are decoded and white space is one space. Scripts, styles, titles and
    comments are no text. Tags may be unclosed, misnested or cut off.
    """
    blocks, stack, pieces, linked = [], [], [], 0
    links = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split()) if pieces else ""
        if text:
            nearest = next((own for name, own in reversed(stack) if len(own) > 1 or name in PARTS), ())
            around = dict.fromkeys(f for _, own in stack for f in own)
            blocks.append((text, (*around, *[f"nearest {f}" for f in nearest]), linked))
        pieces.clear()
        linked = 0

    for match in _TOKENS.finditer(page):
        text, name = match[5], match[3]
        if text is not None:
            pieces.append(text)
            linked += len(text) if links else 0
            continue
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            links = max(0, links + (-1 if match[2] else 1)) if name == "a" else links
            continue
        if name == "br":
            pieces.append(" ")
            continue
        flush()
        links = 0
        if name in VOID:
            continue
        if match[2]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if at is not None:
                del stack[at:]
            continue
        if stack and stack[-1][0] == "p":
            stack.pop()
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in CLOSES.get(name, ()):
                del stack[i:]
                break
            if stack[i][0] in CONTAINERS:
                break
        words = [w.lower() for m in _NAMED.finditer(match[4]) for w in _NAME_WORDS.findall(m[1] or m[2] or m[3] or "")] if match[4] else []
        stack.append((name, (f"in {name}", *[f"named {w}" for w in words])))
    flush()
    return blocks


def text_features(text: str, linked: int) -> tuple[str, ...]:
    """What a block's own text says: length, share of links, sentence marks."""
    words = text.count(" ") + 1
    return (f"words {min(6, words.bit_length())}", f"links {min(3, 3 * linked // max(1, len(text)))}",
            "sentence" if text[-1] in ".!?\"'”»…:;" else "no sentence")


class PageField:
    """A linear-chain conditional random field with the labels 0 (other) and 1 (main text)."""

    def __init__(self, features: dict[str, int], weights: np.ndarray, steps: np.ndarray) -> None:
        self.features, self.weights, self.steps = features, weights, steps.tolist()
        self.known: dict[tuple[str, ...], float] = {}

    def lean(self, features: tuple[str, ...]) -> float:
        """Sum of the weights of some features, remembered."""
        if features not in self.known:
            if len(self.known) > 50_000:
                self.known.clear()
            self.known[features] = float(sum(self.weights[self.features[f]] for f in features if f in self.features))
        return self.known[features]

    def main_blocks(self, blocks: list[tuple[str, tuple[str, ...], int]]) -> list[str]:
        """Texts of the blocks that are main text in the most likely labelling."""
        other, main, back = 0.0, 0.0, []
        (stay_other, to_main), (to_other, stay_main) = self.steps
        for n, (text, around, linked) in enumerate(blocks):
            lean = self.lean(around) + self.lean(text_features(text, linked))
            if not n:
                other, main = 0.0, lean
                back.append((0, 0))
                continue
            from_main = (main + to_other > other + stay_other, main + stay_main > other + to_main)
            other, main = (max(main + to_other, other + stay_other), max(main + stay_main, other + to_main) + lean)
            back.append(from_main)
        label, out = main > other, []
        for n in range(len(blocks) - 1, -1, -1):
            if label:
                out.append(blocks[n][0])
            label = back[n][1 if label else 0]
        return out[::-1]


# Names that sites give to their parts, for the made-up training pages.
MAIN_NAMES = "content article post entry main story body text page prose blog news"
OTHER_PARTS = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs links toc tabs pagination",
    "header": "header masthead top banner logo brand topbar",
    "footer": "footer bottom copyright legal foot imprint",
    "aside": "sidebar aside widget related recommended popular trending rail secondary complementary",
    "notice": "cookie consent notice alert gdpr privacy popup modal overlay message",
    "ad": "ad ads advert advertisement sponsor sponsored promo promotion adsbygoogle",
    "form": "form newsletter subscribe search login signup contact",
    "comments": "comments comment discussion replies reply respond disqus responses reader",
    "share": "share social follow sharing tools",
}
_MARK = "\u2060"
_SYLLABLES = "ka lo mi ne ru ta so ve di pan tor sel".split()


def made_up_page(rng: random.Random) -> str:
    """A page of invented words in a random layout. Blocks of main text begin with a word joiner."""
    pick = lambda words: rng.choice(words.split() if isinstance(words, str) else words)
    word = lambda: "".join(rng.choices(_SYLLABLES, k=rng.randrange(1, 4)))
    say = lambda least, most, end=".": " ".join(word() for _ in range(rng.randrange(least, most))).capitalize() + end
    bare = rng.random() < 0.1

    def wrap(tag: str, names: str, inside: str) -> str:
        how = rng.random()
        tag = tag if how < 0.5 and tag in ("nav", "header", "footer", "aside", "form") else "section" if how < 0.6 else "div"
        named = "" if bare or (tag not in ("div", "section") and rng.random() < 0.5) else f' {pick("class id")}="{pick(names)}{pick(["", "-box", " wide", "_1"])}"'
        return f"<{tag}{named}>{inside}</{tag}>"

    def other(kind: str) -> str:
        items = [f'<a href="/{word()}">{say(1, 4, "")}</a>' for _ in range(rng.randrange(2, 7))]
        listed = "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"
        prose = "".join(f"<p>{say(4, 30)}</p>" for _ in range(rng.randrange(1, 4)))
        inside = {"nav": listed, "header": f"<h1>{say(1, 4, '')}</h1>" if rng.random() < 0.3 else pick([say(1, 5, ""), listed]),
                  "footer": pick([say(3, 12), listed, prose]), "aside": pick([listed, f"<h3>{say(1, 4, '')}</h3>{listed}", prose]),
                  "notice": pick([say(6, 25), prose]), "ad": pick([say(3, 12), prose, items[0]]),
                  "form": f"<p>{say(3, 12)}</p><label>{say(1, 3, '')}</label><input><button>{say(1, 3, '')}</button>",
                  "comments": f"<h3>{say(1, 3, '')}</h3>" + "".join(f'<div class="comment"><p>{say(3, 40)}</p></div>' for _ in range(rng.randrange(1, 5))),
                  "share": listed}[kind]
        return wrap(kind, OTHER_PARTS[kind], inside)

    def main() -> str:
        parts = [f"<{h}>{_MARK}{say(2, 12, pick(['', '', '.']))}</{h}>" for h in ["h1"] if rng.random() < 0.9]
        for _ in range(rng.randrange(1, 14)):
            text = _MARK + say(1, 60)
            parts.append(pick([f"<p>{text}</p>"] * 8 + [f"<p><b>{text}<br><p>", f"<h2>{_MARK}{say(1, 8, '')}</h2>", f"<blockquote>{text}</blockquote>",
                               f"<ul><li>{text}</li><li>{_MARK}{say(1, 9, '')}</li></ul>", f'<p>{text} <a href="/x">{say(1, 4)}</a></p>',
                               f"<pre>{text}</pre>", f"<div>{text}</div>", f"<table><tr><td>{text}</td></tr></table>"]))
            if rng.random() < 0.12:
                parts.append(other(pick("ad share aside form notice nav")))
        if rng.random() < 0.4:
            parts.append(other(pick("comments share footer form aside")))
        inside = "".join(parts)
        how = rng.random()
        inside = f"<article>{inside}</article>" if how < 0.5 else inside
        if how < 0.35:
            return inside
        return f"<main>{inside}</main>" if how > 0.85 else f'<div {pick("class id")}="{pick(MAIN_NAMES)}{pick(["", "-body", " wide"])}">{inside}</div>'

    before = [other(k) for k in ("notice", "header", "nav", "ad", "form", "aside") if rng.random() < 0.45]
    after = [other(k) for k in ("share", "comments", "aside", "ad", "form", "notice", "footer") if rng.random() < 0.45]
    inside = "".join([*before, main(), *after])
    return f"<html><body>{inside if rng.random() < 0.6 else f'<div class={pick(chr(34) + 'wrapper' + chr(34) + ' container site')}>{inside}</div>'}</body></html>"


def train_field(pages: list[str], rounds: int = 200, seed: int = 3) -> PageField:
    """Fit a field to pages whose main blocks begin with a word joiner, by gradient ascent on their likelihood."""
    read = [leaf_blocks(p) for p in pages]
    longest = max(map(len, read))
    features: dict[str, int] = {}
    place, which = [], []
    gold, real = np.zeros((len(read), longest), int), np.zeros((len(read), longest), bool)
    for i, blocks in enumerate(read):
        for j, (text, around, linked) in enumerate(blocks):
            gold[i, j], real[i, j] = _MARK in text, True
            for f in (*around, *text_features(text.replace(_MARK, "") or " ", linked)):
                place.append(i * longest + j)
                which.append(features.setdefault(f, len(features)))
    place, which = np.array(place), np.array(which)
    weights, steps = np.zeros(len(features)), np.zeros((2, 2))
    moments = [np.zeros(len(features)), np.zeros(len(features)), np.zeros((2, 2)), np.zeros((2, 2))]
    seen_steps = np.zeros((2, 2))
    np.add.at(seen_steps, (gold[:, :-1][real[:, 1:]], gold[:, 1:][real[:, 1:]]), 1)
    for n in range(1, rounds + 1):
        lean = np.zeros((*gold.shape, 2))
        lean[:, :, 1] = np.bincount(place, weights[which], minlength=gold.size).reshape(gold.shape)
        ahead, behind = lean.copy(), np.zeros_like(lean)
        for t in range(1, longest):
            ahead[:, t] += np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1])
        for t in range(longest - 2, -1, -1):
            on = behind[:, t + 1] + lean[:, t + 1]
            behind[:, t] = np.where(real[:, t + 1, None], np.logaddexp(on[:, :1] + steps[:, 0], on[:, 1:] + steps[:, 1]), 0)
        both = ahead + behind
        total = np.logaddexp(both[:, :, 0], both[:, :, 1])
        main = np.exp(both[:, :, 1] - total)
        pairs = np.exp(ahead[:, :-1, :, None] + steps + (lean + behind)[:, 1:, None, :] - total[:, 1:, None, None])
        slope = np.bincount(which, ((gold - main) * real).ravel()[place], minlength=len(features)) / len(read) - 1e-4 * weights
        steps_slope = (seen_steps - (pairs * real[:, 1:, None, None]).sum(axis=(0, 1))) / len(read)
        for value, g, mean, square in ((weights, slope, *moments[:2]), (steps, steps_slope, *moments[2:])):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            value += 0.1 * (mean / (1 - 0.9 ** n)) / (np.sqrt(square / (1 - 0.99 ** n)) + 1e-8)
    return PageField(features, weights, steps)


def default_field(pages: int = 500, seed: int = 3) -> PageField:
    """A field trained on made-up pages."""
    rng = random.Random(seed)
    return train_field([made_up_page(rng) for _ in range(pages)])


def extract_main_text(pages: DataFrame, page_field: PageField | None = None) -> DataFrame:
    """(page_id, url, text) of every page: its main blocks, one a line. Null and empty pages give an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(page_field or default_field())

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = batch.slice(at, 200)
                texts = ["\n".join(shared.value.main_blocks(leaf_blocks(page.as_py() or ""))) for page in rows.column(2)]
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")).mapInArrow(extracted, "page_id long, url string, text string")


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of all pages and its length in characters."""
    return extract_main_text(table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
