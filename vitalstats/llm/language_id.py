"""Language identification of mixed-language texts: scripts, word scores, and Viterbi spans."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstats.llm.text import mix, slices

#: First code point of each range, and the script whose letters stand in it.
SCRIPT_RANGES = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0780, "Other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"), (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"), (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"),
    (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, "Other"),
    (0x1780, "Khmer"), (0x1800, "Mongolian"), (0x18B0, "Other"), (0x1C80, "Cyrillic"), (0x1C90, "Georgian"),
    (0x1CC0, "Other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Other"), (0x2C60, "Latin"), (0x2C80, "Other"),
    (0x3040, "Kana"), (0x3100, "Other"), (0x3130, "Hangul"), (0x3190, "Other"), (0x31F0, "Kana"), (0x3200, "Other"),
    (0x3400, "Han"), (0xA000, "Other"), (0xA640, "Cyrillic"), (0xA6A0, "Other"), (0xA720, "Latin"), (0xA800, "Other"),
    (0xAC00, "Hangul"), (0xD800, "Other"), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB13, "Armenian"),
    (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFE00, "Other"), (0xFE70, "Arabic"), (0xFF00, "Latin"),
    (0xFF66, "Kana"), (0xFFA0, "Other"), (0x20000, "Han"), (0x323B0, "Other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
UNKNOWN = "und"
#: Character trigrams are counted in this many cells.
CELLS = 1 << 16
#: A language is a candidate for a word if this share of its training words has the word's script.
SCRIPT_SHARE = 0.001
#: What changing the language between two words costs, in natural-log units.
SWITCH_PENALTY = 8.0
#: Words in a block of the Viterbi search.
BLOCK = 32
#: Bytes of text handled at a time; the arrays of letters and scores take about 60 times as much.
TEXT_BYTES = 400_000


@functools.cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: whether it is a letter, and the number of its script."""
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    starts, names = zip(*SCRIPT_RANGES)
    ranks = np.array([SCRIPTS.index(n) for n in names], np.uint8)
    return letter, ranks[np.searchsorted(starts, np.arange(0x110000), side="right") - 1]


@dataclass
class LetterWords:
    """Runs of letters in texts: cells of their trigrams, where each run starts among them, its
    script, its length, and the first run of each text (one more entry than texts)."""

    cells: np.ndarray
    starts: np.ndarray
    scripts: np.ndarray
    sizes: np.ndarray
    first: np.ndarray


def letter_words(texts: pa.Array) -> LetterWords:
    lowered = [(x or "").lower() for x in texts.to_pylist()]
    codes = np.frombuffer((" ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter, script = _letters()
    inside = letter[codes]
    edge = np.diff(np.concatenate([[0], inside.view(np.int8), [0]]))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    bounds = np.cumsum([0] + [len(x) + 1 for x in lowered])
    plain = np.where(inside, codes, 32).astype(np.uint64)
    # A letter's trigram is the letter with its two neighbours; outside the word they count as a space.
    at = np.flatnonzero(inside)
    before, after = plain[at - 1] if len(at) and at[0] else np.concatenate([[32], plain[at[1:] - 1]]).astype(np.uint64), plain[at + 1]
    cells = (mix((before << np.uint64(42)) | (plain[at] << np.uint64(21)) | after[:len(at)]) >> np.uint64(48)).astype(np.int64)
    sizes = ends - starts
    return LetterWords(cells, np.cumsum(sizes) - sizes, script[codes[starts]], sizes, np.searchsorted(starts, bounds))


@dataclass
class LanguageModel:
    """Log probability of each trigram cell (rows) in each language, and the candidates by script."""

    languages: list[str]
    scores: np.ndarray
    candidates: np.ndarray


def train(labelled: DataFrame, *, max_documents: int = 50_000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a sample of about ``max_documents`` rows.

    The sample is drawn by a hash of the text, so it doesn't depend on the order of rows. Rows with a
    null text or lang teach nothing. Counts are summed in Spark; what reaches the driver is one
    number per language and trigram cell, whatever the input's size.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    n = labelled.select("lang").count()
    if n > max_documents:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * max_documents / n)

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, limit=TEXT_BYTES):
            found = letter_words(batch["text"])
            sums = np.concatenate([[0], np.cumsum(found.sizes)])
            for i, lang in enumerate(batch["lang"].to_pylist()):
                own = totals.setdefault(lang, np.zeros(CELLS + len(SCRIPTS), np.int64))
                a, b = found.first[i], found.first[i + 1]
                np.add.at(own, found.cells[sums[a]:sums[b]], 1)
                np.add.at(own, CELLS + found.scripts[a:b].astype(np.int64), 1)
        for lang, own in totals.items():
            cells = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(cells), "cell": cells, "n": own[cells]})

    counts = labelled.mapInArrow(count, "lang string, cell bigint, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((CELLS + len(SCRIPTS), len(languages)))
    table[counts["cell"], np.searchsorted(languages, counts["lang"]) if languages else []] = counts["n"]
    cells, scripts = table[:CELLS] + 0.5, table[CELLS:]
    return LanguageModel(languages, np.log(cells / cells.sum(axis=0)).astype(np.float32),
                         scripts > SCRIPT_SHARE * scripts.sum(axis=0))


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word: the sum of word scores less ``penalty`` for each change.

    ``scores`` has a row per word; ``first`` marks where texts begin (one more entry than texts). The
    search goes over blocks of words of all texts at once: within blocks for every language that a
    block may be entered with, then from block to block along a text.
    """
    n, k = scores.shape
    counts = np.diff(first)
    blocks = -(-counts // BLOCK)
    ends = np.cumsum(blocks)
    total = int(ends[-1]) if len(ends) else 0
    if not total:
        return np.zeros(0, np.int64)
    padded = np.zeros((total * BLOCK, k), np.float32)
    place = np.arange(n) + np.repeat((ends - blocks) * BLOCK - first[:-1], counts)
    padded[place] = scores
    padded = padded.reshape(total, BLOCK, k)
    switch = (penalty * (1 - np.eye(k))).astype(np.float32)

    # best[b, i, j]: the best sum over block b if the word before it has language i and its last j.
    best = np.repeat(-switch[None], total, axis=0)
    for t in range(BLOCK):
        if t:
            best = np.maximum(best, best.max(axis=2, keepdims=True) - penalty)
        best += padded[:, t, None, :]
    entry = np.zeros((total, k), np.float32)
    level, position = ends - blocks, np.arange(len(blocks))
    for step in range(1, int(blocks.max())):
        position = position[blocks[position] > step]
        b = level[position] + step
        entry[b] = (entry[b - 1][:, :, None] + best[b - 1]).max(axis=1)
        entry[b] -= entry[b].max(axis=1, keepdims=True)

    # Forward sums of every word from the blocks' entries, then back from the last word.
    sums = np.empty((total, BLOCK, k), np.float32)
    now = entry
    heads = np.zeros(total, bool)
    heads[level[blocks > 0]] = True
    for t in range(BLOCK):
        moved = np.maximum(now, now.max(axis=1, keepdims=True) - penalty)
        now = (np.where(heads[:, None], now, moved) if t == 0 else moved) + padded[:, t]
        sums[:, t] = now
    # For each language of the next block's first word, the language of every word of this block.
    path = np.empty((total, BLOCK, k), np.int8 if k < 128 else np.int16)
    after = np.broadcast_to(np.arange(k), (total, k))
    rows = np.arange(total)[:, None]
    for t in range(BLOCK - 1, -1, -1):
        top = sums[:, t].argmax(axis=1)[:, None]
        after = np.where(sums[rows, t, after] >= sums[rows, t, top] - penalty, after, top)
        path[:, t] = after
    chosen = np.empty(total, np.int64)
    last = ends[blocks > 0] - 1
    chosen[last] = sums[last, -1].argmax(axis=1)
    position = np.flatnonzero(blocks > 1)
    for step in range(1, int(blocks.max())):
        position = position[blocks[position] > step]
        b = ends[position] - 1 - step
        chosen[b] = path[b + 1, 0, chosen[b + 1]]
    return np.take_along_axis(path, chosen[:, None, None], axis=2).reshape(-1)[place].astype(np.int64)


def identify(docs: DataFrame, model: LanguageModel, *, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The language of every text, and its spans: ``doc_id``, ``lang_pred``, ``score``, ``spans``.

    A word's script leaves only the languages written in it; trigram scores of the words and a
    penalty for changing the language then label every word. ``spans`` lists runs of one language
    as ``lang``, ``words`` and ``letters``. ``lang_pred`` has the most letters, ``score`` is their
    share (0 to 1). Words in a script of no learned language have no label but count as letters, so
    a text of only such words gets the first language with a score of 0. ``und`` with a score of 0
    stands for a null text, one without letters, or a model that has learned nothing. Repeated rows
    give repeated results. Other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by CELLS and the languages

    def label(batches):
        model = shared.value
        k = len(model.languages)
        for batch in slices(batches, limit=TEXT_BYTES):
            found = letter_words(batch["text"])
            counts = np.diff(found.first)
            if k and len(found.starts):
                sums = np.stack([np.add.reduceat(model.scores[:, j][found.cells], found.starts) for j in range(k)], axis=1)
                open_to = model.candidates[found.scripts]
                known = open_to.any(axis=1)
                sums = np.where(open_to, sums, np.where(known[:, None], -1e4, 0)).astype(np.float32)
                langs = viterbi(sums, found.first, penalty)
            preds, shares, spans = [], [], []
            for i, n in enumerate(counts):
                if not n or not k:
                    preds.append(UNKNOWN), shares.append(0.0), spans.append([])
                    continue
                a, b = found.first[i], found.first[i + 1]
                own, sizes = langs[a:b], found.sizes[a:b]
                letters = np.bincount(own, sizes * known[a:b], k)
                preds.append(model.languages[letters.argmax()])
                shares.append(float(letters.max() / sizes.sum()))
                heads = np.flatnonzero(np.diff(own, prepend=-1))
                spans.append([{"lang": model.languages[own[h]], "words": int(w), "letters": int(s)}
                              for h, w, s in zip(heads, np.diff(heads, append=n), np.add.reduceat(sizes, heads))])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(preds), pa.array(shares, pa.float64()),
                 pa.array(spans, pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64()), ("letters", pa.int64())])))],
                ["doc_id", "lang_pred", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        label, "doc_id bigint, lang_pred string, score double, spans array<struct<lang:string,words:bigint,letters:bigint>>")


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept out of training: a quarter of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 4 == 2, F.lit(False))
