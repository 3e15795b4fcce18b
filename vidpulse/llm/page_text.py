"""The main text of web pages, without what surrounds it on every page of a host.

A page is read into blocks of text, whose words form one stream. All suffixes of
a host's streams are put in order, which brings passages that several pages
share next to one another: these are boilerplate. Markup has the last word, as
passages also recur in articles, and rare notices may not recur at all: what a
page marks as its article stays whole, and the remaining unique words count as
text only on pages that mark no article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from vidpulse.llm.columns import Carried
from vidpulse.llm.url_filter import host
from vidpulse.session import freed_shuffles, materialize, scratch_dir

#: What an element says of its text, by growing certainty that it belongs to the article.
NAMED, OPEN, MAIN, ARTICLE = range(4)

#: Into how many stretches, at most, the order of all suffixes is cut, to be made one after another.
STRETCHES = 22
#: About how many suffixes a task puts in order.
TASK_SUFFIXES = 400_000

INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q ruby s samp script small span strike strong style sub sup template time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style title textarea template iframe".split())
APART = frozenset("nav footer aside form button select dialog menu noscript svg".split())
#: Words in a class, id or role that mark menus, headers, footers, sidebars, notices, adverts, and comments of readers.
APART_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related search share sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:"[^"]*"|'[^']*'|[^"'>])*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/<>]*)([^<>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
_LABEL = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile("[a-z]+")


def _region(name: str, attributes: str, around: int) -> int:
    """What an element's text counts as, given what the text around it does."""
    labels = {word for _, value in _LABEL.findall(attributes) for word in _WORD.findall(value.lower())} if attributes else set()
    if name in ("html", "body"):
        return around
    if name in APART or (name == "header" and around < MAIN):
        return NAMED
    if name in ("article", "main") or "main" in labels and "role" in attributes:
        return NAMED if around == NAMED or labels & {"comment", "comments"} else max(around, ARTICLE if name == "article" else MAIN)
    return NAMED if labels & APART_WORDS else around


def blocks(page: str) -> list[tuple[int, str]]:
    """The blocks of visible text in page order, each with what its element says of it.

    Character references are decoded, and white space within a block is one space.
    """
    found: list[tuple[int, str]] = []
    parts: list[str] = []  # of the present block, all in one region
    held = OPEN
    stack, depth = [("", OPEN)], Counter()

    def close_block() -> None:
        if text := " ".join("".join(parts).split()):
            found.append((held, text))
        parts.clear()

    at = 0
    while at < len(page):
        tag = _TAG.search(page, at)
        end = tag.start() if tag else len(page)
        if end > at:
            if stack[-1][1] != held:
                close_block()
                held = stack[-1][1]
            parts.append(unescape(page[at:end]))
        if tag is None:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if name and name not in INLINE:
            close_block()
        if tag[1] or tag[4]:
            if depth[name]:  # closes whatever is still open inside
                inner = None
                while inner != name:
                    inner = stack.pop()[0]
                    depth[inner] -= 1
        elif name in UNSEEN:
            end_tag = re.compile(f"</{name}", re.I).search(page, at)
            at = end_tag.start() if end_tag else len(page)
        elif name and name not in VOID:
            if stack[-1][0] == "p" and name not in INLINE:  # a paragraph ends where the next block starts
                stack.pop()
                depth["p"] -= 1
            stack.append((name, _region(name, tag[3] or tag[6] or "", stack[-1][1])))
            depth[name] += 1
    close_block()
    return found


def boilerplate(page: list[tuple[int, str]], starts: Sequence[int], length: int) -> np.ndarray:
    """Which words of a page belong to shared passages, given where these start.

    A passage that ends a few words into a block says nothing about it: shared
    words count if they fill their block or are at least ``length`` in a row.
    """
    sizes = [text.count(" ") + 1 for _, text in page]
    shared = np.zeros(sum(sizes), bool)
    for i in range(length if len(starts) else 0):
        shared[np.asarray(starts) + i] = True
    if not shared.any():
        return shared
    block = np.repeat(np.arange(len(sizes)), sizes)
    first = np.r_[0, np.flatnonzero(np.diff(block) | np.diff(shared.view(np.int8))) + 1]
    runs = np.diff(first, append=len(shared))
    return shared & np.repeat(runs >= np.minimum(length, np.array(sizes)[block[first]]), runs)


def main_text(page: list[tuple[int, str]], shared: np.ndarray) -> str:
    """The article of a page; if none is marked, the unique words of blocks that nothing names otherwise."""
    best = max((region for region, _ in page), default=OPEN)
    if best >= MAIN:
        return " ".join(text for region, text in page if region == best)
    kept, at = [], 0
    for region, text in page:
        words = text.split(" ")
        if region == OPEN:
            kept += [word for word, again in zip(words, shared[at : at + len(words)]) if not again]
        at += len(words)
    return " ".join(kept)


@F.pandas_udf(BinaryType())
def _word_codes(html: pd.Series) -> pd.Series:
    """A 32-bit number for each word of a page; the lowest bit tells whether the page marks it as its article."""
    found = [blocks(page) for page in html]
    texts = pa.array([text for page in found for _, text in page], pa.large_string())
    words = pc.split_pattern(texts, " ")
    inside = np.repeat([region >= MAIN for page in found for region, _ in page], words.value_lengths())
    distinct = words.flatten().dictionary_encode()  # so that each word is numbered once
    numbers = np.array([crc32(word.encode()) & ~1 for word in distinct.dictionary.to_pylist()], np.uint32)
    codes = numbers[distinct.indices.to_numpy()] | inside.astype(np.uint32)
    ends = np.cumsum([sum(text.count(" ") + 1 for _, text in page) for page in found])
    return pd.Series([part.tobytes() for part in np.split(codes, ends)[:-1]], html.index, dtype=object)


# Suffixes are columns of a table of 32-bit numbers. Its rows are the first words, which each host numbers
# in its own way, whether these touch an article, the page's URL, its HTML, and the place in the page.
_INSIDE, _URL, _HTML, _AT = -4, -3, -2, -1


def _in_order(suffixes: np.ndarray) -> np.ndarray:
    """Sort suffixes by their words, then those outside articles first, then by page."""
    lead = np.zeros(suffixes.shape[1], np.uint64)
    for row in suffixes[:_INSIDE][:4]:
        lead = lead << np.uint64(16) | row >> np.uint32(15)
    order = np.argsort(lead)
    same = np.diff(lead[order]) == 0
    tied = np.flatnonzero(np.r_[False, same] | np.r_[same, False])  # only these need a look at all the rest
    rest = suffixes[:_HTML, order[tied]]
    order[tied] = order[tied][np.lexsort([*rest[::-1], lead[order[tied]]])]
    return suffixes[:, order]


def _repeated(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ordered suffixes begin like one of another page, and which suffices to tell this to the others.

    An article may be quoted elsewhere, which makes it no boilerplate there: words
    outside articles are repeated only if another page has them outside its article.
    """
    inside, url = suffixes[_INSIDE] > 0, suffixes[_URL]
    new = np.r_[True, (suffixes[:_INSIDE, 1:] != suffixes[:_INSIDE, :-1]).any(axis=0)]
    first, run = np.flatnonzero(new), np.cumsum(new) - 1
    anywhere = np.minimum.reduceat(url, first) < np.maximum.reduceat(url, first)
    outside = np.minimum.reduceat(np.where(inside, np.uint32(2**32 - 1), url), first) < np.maximum.reduceat(np.where(inside, np.uint32(0), url), first)
    border = new | np.r_[True, inside[1:] != inside[:-1]]
    return np.where(inside, anywhere[run], outside[run]), border | np.r_[border[1:], True]


def _places(suffixes: np.ndarray) -> pa.RecordBatch:
    page = suffixes[_URL].astype(np.uint64) << np.uint64(32) | suffixes[_HTML]
    return pa.RecordBatch.from_arrays([pa.array(page.view(np.int64)), pa.array(suffixes[_AT].view(np.int32))], ["page", "at"])


def _stretch(streams: DataFrame, length: int, part: int, parts: int, tasks: int) -> DataFrame:
    """Where repeated passages start (``page``, ``at``), of the suffixes whose first word belongs to ``part`` of ``parts``.

    Each batch of pages is ordered where it is read. Of a passage that several of
    its pages have, only the outermost pages are compared with other batches, so a
    menu on all pages of a large host doesn't have to fit one task.
    """
    width = length + 4

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page, host = (batch[name].to_numpy(zero_copy_only=False) for name in ("page", "host"))
            texts = batch["codes"].to_pylist()
            codes = np.frombuffer(b"".join(texts), np.uint32)
            sizes = np.array([len(text) // 4 for text in texts])
            ends = np.cumsum(sizes)
            start = np.flatnonzero((codes >> 1) % parts == part)
            owner = np.searchsorted(ends, start, "right")
            fits = start + length <= ends[owner]
            start, owner = start[fits], owner[fits]
            if not len(start):
                continue
            suffixes = np.zeros((width, len(start)), np.uint32)
            for i in range(length):
                word = codes[start + i]
                suffixes[i] = word >> 1 ^ (host >> 31 * (i % 2) & 0x7FFFFFFF).astype(np.uint32)[owner]
                suffixes[_INSIDE] |= word & 1
            suffixes[_URL], suffixes[_HTML] = (page >> 32 & 0xFFFFFFFF)[owner], (page & 0xFFFFFFFF)[owner]
            suffixes[_AT] = start - (ends - sizes)[owner]
            suffixes = _in_order(suffixes)
            repeated, telling = _repeated(suffixes)
            settled, rest = suffixes[:, repeated & ~telling], suffixes[:, ~repeated | telling]
            mixed = np.zeros(rest.shape[1], np.uint64)
            for row in rest[:_INSIDE]:
                mixed = (mixed ^ row) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(32)
            task = (mixed % np.uint64(tasks)).astype(np.int32)
            order = np.argsort(task, kind="stable")
            there, begin = np.unique(task[order], return_index=True)
            found = [rest[:, places].tobytes() for places in np.split(order, begin[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([*there, int(page[owner[0]] % tasks)], pa.int32()), pa.array([*found, settled.tobytes()], pa.binary()), pa.array([False] * len(found) + [True])],
                ["task", "suffixes", "settled"],
            )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for found, settled in zip(batch["suffixes"].to_pylist(), batch["settled"].to_pylist()):
                suffixes = np.frombuffer(found, np.uint32).reshape(width, -1)
                if settled:
                    yield _places(suffixes)
                else:
                    held.append(suffixes)
        if held:
            suffixes = _in_order(np.concatenate(held, axis=1))
            yield _places(suffixes[:, _repeated(suffixes)[0]])

    dealt = streams.mapInArrow(deal, "task int, suffixes binary, settled boolean")
    return dealt.repartition(tasks, "task").mapInArrow(meet, "page long, at int")


def repeated_passages(streams: DataFrame, length: int) -> DataFrame:
    """Where passages of ``length`` words start that several pages of a host share: ``page``, ``starts``.

    ``streams`` has the columns ``page`` (hashes of URL and HTML, 32 bits each),
    ``host`` (a hash), and ``codes`` of the words. The order of all suffixes takes
    many times the room of the text, so it is made in stretches, one after
    another, and each gives its room back.
    """
    spark = streams.sparkSession
    with freed_shuffles(spark), scratch_dir(spark, "passages") as folder:
        streams.write.parquet(f"{folder}/streams")
        streams = spark.read.parquet(f"{folder}/streams")
        words = streams.agg(F.sum(F.octet_length("codes"))).first()[0] or 0
        words //= 4
        parts = min(STRETCHES, 1 + words // TASK_SUFFIXES)
        for part in range(parts):
            _stretch(streams, length, part, parts, 1 + words // (parts * TASK_SUFFIXES)).write.mode("append").parquet(f"{folder}/found")
        return materialize(spark.read.parquet(f"{folder}/found").groupBy("page").agg(F.collect_set("at").alias("starts")))


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html", length: int = 5) -> DataFrame:
    """Add the main text of every page as ``text`` ("" if it has none), and ``repeated_words``.

    ``repeated_words`` counts the words that lie in a passage of at least
    ``length`` words which another page of the host has too; outside the article,
    passages of other pages' articles don't count. Pages are told apart by their
    URL, so a page that was fetched twice repeats nothing. Pages without a valid
    URL form one host. Null HTML counts as empty. Input columns with the names of
    the new ones are replaced.
    """
    source = Carried(pages, url_column, html_column)
    url = F.col(source.at[url_column])
    rows = source.df.withColumn("_html", F.coalesce(source.at[html_column], F.lit("")))
    rows = rows.withColumn("_page", F.shiftleft(F.xxhash64(url), 32).bitwiseOR(F.xxhash64("_html").bitwiseAND(F.lit(2**32 - 1))))
    passages = repeated_passages(rows.select(F.col("_page").alias("page"), F.xxhash64(host(url)).alias("host"), _word_codes("_html").alias("codes")), length)

    def finish(html: pd.Series, starts: pd.Series) -> pd.DataFrame:
        found = []
        for page, places in zip(map(blocks, html), starts):
            shared = boilerplate(page, places if places is not None else (), length)
            found.append((main_text(page, shared), int(shared.sum())))
        return pd.DataFrame(found, columns=["text", "repeated_words"])

    made = F.pandas_udf(finish, "text string, repeated_words long")("_html", "starts")
    found = rows.join(passages.withColumnRenamed("page", "_page"), "_page", "left").withColumn("_made", made)
    return source.restore(found, {"text": F.col("_made.text"), "repeated_words": F.col("_made.repeated_words")})
