"""Phrases whose words stand together more often than apart, per language.

Every word opens one window: itself and the words that follow it in its piece of text, up to the
longest phrase, padded with nulls. Only these windows are counted. A ROLLUP over their columns then
sums them to the counts of all shorter phrases, since each occurrence of a phrase begins one window.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstats.llm.text import mix, slices, utf8, words

#: Longest phrase, in words.
LONGEST = 4
#: Phrases are dealt into so many counters, to see which can't be frequent. In a corpus of many times as
#: many words they let more rare windows through, which costs shuffle, but the result stays the same.
COUNTERS = 1 << 27
#: Phrases that a task counts before it sends their counters on.
GATHERED = 4_000_000
#: Counters added up together; their places take two bytes.
_PART = 1 << 15
#: Parts in which the phrases of a language are ranked first.
_PARTS = 64

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_FOLDED[[ord(c) for c in ".,;:!?\n\v\f\r"]] = ord("\n")


class Positions:
    """All words of some texts in order: their hashes, whether the next one follows in the same piece,
    and the text that they stand in."""

    def __init__(self, texts: pa.Array):
        data, bounds = utf8(texts)
        data = _FOLDED[data]
        self.found = words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)))
        starts, ends = self.found.starts, self.found.ends
        self.text = np.searchsorted(self.found.first, np.arange(len(starts)), side="right") - 1
        marks = np.append(0, np.cumsum(data == ord("\n")))
        self.followed = np.zeros(len(starts), bool)
        self.followed[:-1] = (marks[starts[1:]] == marks[ends[:-1]]) & (self.text[1:] == self.text[:-1])

    def counters(self, langs: np.ndarray, counters: int) -> list[np.ndarray]:
        """The counter of the phrases of one word, two words and so on that begin at each word. ``langs`` has
        a number for the language of each text, and ``counters`` is how many there are."""
        hashes = self.found.hashes()
        phrase, out = hashes + mix(langs)[self.text], []
        for k in range(1, LONGEST + 1):
            out.append((mix(phrase) % np.uint64(counters)).astype(np.int64))
            phrase = mix(phrase) + np.roll(hashes, -k)
        return out

    def codes(self) -> tuple[np.ndarray, pa.Array]:
        """The number of each word among the distinct ones, and these."""
        data, starts, ends = self.found.data, self.found.starts, self.found.ends
        # Words and the gaps between them, end to end, so that no byte is copied.
        edges = np.append(np.column_stack([starts, ends]).ravel(), len(data)).astype(np.int64)
        both = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data))
        coded = both.dictionary_encode()
        return coded.indices.to_numpy()[::2], coded.dictionary


def _language_numbers(batch: pa.RecordBatch) -> np.ndarray:
    """A number for the language of each text, the same in every task."""
    coded = batch["lang"].dictionary_encode()
    return np.array([crc32(x.encode()) for x in coded.dictionary.to_pylist()], np.uint64)[coded.indices.to_numpy()]


def _set(bits: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Whether the bit of each counter is set."""
    return (bits[counters >> 3] >> (counters & 7).astype(np.uint8) & 1).astype(bool)


def _possible(at: Positions, places: list[np.ndarray], bits: list[np.ndarray]) -> list[np.ndarray]:
    """Where phrases of one word, two words and so on begin that may be frequent, as far as ``bits`` tell.

    Words and pairs have the first bitmap; phrases of more words, all of whose pairs must pass, the second.
    """
    whole, out = [np.ones(len(at.text), bool), at.followed], []
    for k in range(LONGEST):
        own = whole[k] if k < 2 else out[k - 1] & np.append(out[1][k - 1:], np.zeros(k - 1, bool))
        known = bits[min(k // 2, 1)] if k // 2 < len(bits) else None
        out.append(own if known is None else own & _set(known, places[k]))
    return out


def _frequent(texts: DataFrame, least: int, counters: int, known: list[np.ndarray]) -> np.ndarray:
    """A bitmap of the counters that reach ``least``. A phrase whose counter does not is rarer than that
    (Park, Chen and Yu, 1995); one that shares its counter with others may be rare as well.

    Counts words and pairs of words, or longer phrases if the bitmap of those is ``known``. Counters leave a
    task in parts, as the places and values of those in use.
    """

    def packed(used: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        parts, starts = np.unique(used // _PART, return_index=True)
        bounds = pa.array(2 * np.append(starts, len(used)), pa.int32()).buffers()[1]
        columns = (pa.py_buffer(x.astype("<u2")) for x in (used % _PART, np.minimum(n, least)))
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), *(pa.Array.from_buffers(pa.binary(), len(parts), [None, bounds, x]) for x in columns)],
                                          ["part", "places", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = slice(2, None) if known else slice(0, 2)
        held: list[np.ndarray] = []
        for batch in slices(batches):
            at = Positions(batch["text"])
            places = at.counters(_language_numbers(batch), counters)
            held += [p[own].astype(np.int32) for p, own in zip(places[chosen], _possible(at, places, known)[chosen])]
            if sum(map(len, held)) > GATHERED:
                yield packed(*np.unique(np.concatenate(held), return_counts=True))
                held = []
        if held:
            yield packed(*np.unique(np.concatenate(held), return_counts=True))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, totals = None, np.zeros(_PART, np.int64)
        bits = lambda: pa.RecordBatch.from_pydict({"part": [part], "bits": [np.packbits(totals >= least, bitorder="little").tobytes()]})
        for batch in batches:
            for own, places, n in zip(*(batch[c].to_pylist() for c in ("part", "places", "counts"))):
                if own != part:
                    if part is not None:
                        yield bits()
                    part, totals[:] = own, 0
                totals[np.frombuffer(places, "<u2")] += np.frombuffer(n, "<u2")
        if part is not None:
            yield bits()

    found = (texts.mapInArrow(count, "part bigint, places binary, counts binary").repartition("part").sortWithinPartitions("part")
             .mapInArrow(add_up, "part bigint, bits binary").collect())
    bits = np.zeros((-(-counters // _PART), _PART // 8), np.uint8)
    for row in found:
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _windows(texts: DataFrame, bits: list[np.ndarray]) -> DataFrame:
    """How often each window of words occurs: ``lang``, ``w1`` to the last and ``n``, in parts to be added up.

    A window ends where its piece of text does, or with the longest phrase that may be frequent. Without
    any it is null throughout: it counts only as a word of its language.
    """
    columns, counters = [f"w{k}" for k in range(1, LONGEST + 1)], 8 * len(bits[0])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            at = Positions(batch["text"])
            if not len(at.text):
                continue
            possible = _possible(at, at.counters(_language_numbers(batch), counters), bits)
            (codes, distinct), langs = at.codes(), batch["lang"].dictionary_encode()
            leads = [np.where(np.logical_and.reduce(possible[:k + 1]), np.roll(codes, -k), -1) for k in range(LONGEST)]
            table = pa.table([langs.indices.to_numpy()[at.text], *leads], ["lang", *columns])
            table = table.group_by(table.column_names, use_threads=False).aggregate([([], "count_all")])
            names = lambda column, of: of.take(pc.if_else(pc.less(column, 0), None, column).combine_chunks()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([names(table["lang"], langs.dictionary), *(names(table[c], distinct) for c in columns),
                                              table["count_all"].combine_chunks()], ["lang", *columns, "n"])

    return texts.mapInArrow(count, f"lang string, {', '.join(f'{c} string' for c in columns)}, n bigint")


def _phrase_counts(texts: DataFrame, least: int, counters: int) -> DataFrame:
    """``lang``, ``words`` (an array) and ``n`` of each phrase that occurs ``least`` times or more, and
    with no words the number of all words of each language."""
    columns = [f"w{k}" for k in range(1, LONGEST + 1)]
    bits: list[np.ndarray] = []
    for _ in range(2):
        bits.append(_frequent(texts, least, counters, bits[:]))
    longest = _windows(texts, bits).groupBy("lang", *columns).agg(F.sum("n").alias("n"))
    counts = (longest.rollup("lang", *columns)
              .agg(F.sum("n").alias("n"), F.grouping_id().alias("level")).where("lang is not null"))
    # Of the columns that a row sums over, each sets a bit of its level. What is left must hold words.
    length = LONGEST - F.bit_count("level").cast("int")
    words_of = F.slice(F.array(*columns), 1, length)
    return (counts.select("lang", words_of.alias("words"), "n")
            .where((F.size("words") == 0) | F.get("words", F.size("words") - 1).isNotNull() & (F.col("n") >= least)))


def _text(phrase: Column) -> Column:
    return F.array_join(phrase, " ")


def collocations(docs: DataFrame, *, least: int = 30, absorbed: int = 80, top: int = 2000,
                 counters: int = COUNTERS) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A-Z are lower-cased, texts are cut into pieces at the marks ``.,;:!?`` and at line ends, and pieces
    into words at spaces and tabs. A phrase of two to four words that occurs ``a`` times, ``least`` or more,
    is cut in two where the score ``2000000 a / (l + r)``, rounded down, is lowest (first such place);
    ``l`` and ``r`` count its parts, and ``n`` all words of the language. It is left out if a longer phrase
    around it occurs at least ``absorbed`` percent as often. Equal scores rank by ``a``, then by phrase.

    ``counters`` is a multiple of 2^15. A null language is ``und``; null and blank texts have no words. Repeated rows count each. Other
    columns are not read.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = _phrase_counts(texts, least, counters).checkpoint()
    n = counts.where(F.size("words") == 0).select("lang", "n")
    counts = counts.where(F.size("words") > 0).withColumn("phrase", _text(F.col("words")))
    phrases = counts.where(F.size("words") > 1).select("lang", "phrase", "words", F.col("n").alias("a"))
    parts = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    score = F.expr("(cast(a AS decimal(20,0)) * 2000000) div (cast(l AS decimal(20,0)) + r)")

    size = F.size("words")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
            .select("lang", "phrase", "a", "k", _text(F.slice("words", F.lit(1), F.col("k"))).alias("first"),
                    _text(F.slice("words", F.col("k") + 1, size - F.col("k"))).alias("rest"))
            .join(parts("first", "l"), ["lang", "first"]).join(parts("rest", "r"), ["lang", "rest"])
            .withColumn("score", score))
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda i: _text(F.slice("words", i, k)))))
    around = (phrases.where(size > 2).select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (lowest.join(around, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") * F.lit(100).cast("decimal(3,0)") < F.col("a") * F.lit(absorbed).cast("decimal(3,0)")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    # The best of each part of a language first, so that no task ranks all of its phrases.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(_PARTS))
    for by in (["lang", part], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= top)
    return kept.join(n, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
