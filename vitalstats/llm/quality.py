"""Quality rules for texts: word and repetition measures, and tokeniser fertility with bands."""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstats.llm.language_id import SCRIPTS, letter_words
from vitalstats.llm.text import mix, slices, words
from vitalstats.operators.joins import bounded_broadcast

SYMBOLS = "#*$%&|<>"
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: A band reaches this many interquartile ranges beyond the quartiles of its language. Of widths in steps
#: of a quarter, this one gave the fewest wrong verdicts on texts labelled good or bad (even doc_id only).
BAND_WIDTH = 2.5
MEASURES = ("chars_per_token", "byte_share", "token_entropy")


@functools.cache
def _vocabulary(path: str):
    """The processor of a piece vocabulary, and which of its pieces are single bytes."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    return pieces, np.array([pieces.is_byte(i) for i in range(pieces.vocab_size())])


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, how many words stand in a three-word window that occurs twice or more in it."""
    covered = np.zeros(len(hashes), bool)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if len(hashes) > 2:
        at = np.flatnonzero(owner[2:] == owner[:-2])
        factor = np.uint64(0x9E3779B97F4A7C15)
        keys = mix(((hashes[at] * factor + hashes[at + 1]) * factor + hashes[at + 2]) ^ mix(owner[at].astype(np.uint64)))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(at) else at
        for k in range(3):
            covered[twice + k] = True
    return np.bincount(owner, covered, len(first) - 1).astype(np.int64)


def _repeated_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def measures(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Measures of every whole text, a row per input row (see ``judge``)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def measure(batches):
        pieces, is_byte = _vocabulary(path)
        symbols = np.isin(np.arange(256), list(SYMBOLS.encode()))
        for batch in slices(batches, limit=4_000_000):
            found, n = words(batch["text"]), batch.num_rows
            counts = np.diff(found.first)
            owner = np.repeat(np.arange(n), counts)
            chars = np.concatenate([[0], np.cumsum((found.data & 0xC0) != 0x80)])
            sizes = chars[found.ends] - chars[found.starts]
            symbol = np.concatenate([[0], np.cumsum(symbols[found.data])])[found.bounds]
            hashes = found.hashes()
            # Equal words have equal tokens, so each distinct word of the slice is encoded once.
            _, sample, word = np.unique(hashes, return_index=True, return_inverse=True)
            data = found.data.tobytes()
            ids = pieces.encode([data[a:b].decode("utf-8", "replace") for a, b in zip(found.starts[sample].tolist(), found.ends[sample].tolist())], num_threads=1) if len(sample) else []
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((t for x in ids for t in x), np.int64, int(lengths.sum()))
            starts, own = np.cumsum(lengths) - lengths, lengths[word]
            stream = flat[np.repeat(starts[word] - (np.cumsum(own) - own), own) + np.arange(own.sum())]
            tokens = np.bincount(owner, own, n)
            edges = np.concatenate([[0], np.cumsum(tokens)]).astype(np.int64)
            entropy = np.zeros(n)
            for i in range(n):
                if tokens[i] > 1:
                    seen = np.sort(stream[edges[i]:edges[i + 1]])
                    share = np.diff(np.flatnonzero(np.diff(seen, prepend=-1, append=-1))) / tokens[i]
                    entropy[i] = -(share * np.log2(share)).sum() / np.log2(tokens[i])
            byte = np.diff(np.concatenate([[0], np.cumsum(is_byte[stream])])[edges])
            letters = letter_words(batch["text"])
            scripts = []
            for a, b in zip(letters.first[:-1], letters.first[1:]):
                scripts.append(SCRIPTS[np.bincount(letters.scripts[a:b], letters.sizes[a:b]).argmax()] if a < b else "none")
            word_chars = np.bincount(owner, sizes, n).astype(np.int64)
            some = np.maximum(tokens, 1)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(counts), pa.array(word_chars), pa.array(np.diff(symbol)),
                pa.array([_repeated_lines(x or "") for x in batch["text"].to_pylist()], pa.int64()),
                pa.array(_repeated_words(hashes, found.first)), batch["lang"], pa.array(scripts),
                pa.array(tokens.astype(np.int64)), pa.array(word_chars / some), pa.array(byte / some), pa.array(entropy)],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lang", "script", "n_tokens", *MEASURES])

    return docs.select("doc_id", "text", "lang").mapInArrow(
        measure, "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
                 " lang string, script string, n_tokens bigint, chars_per_token double, byte_share double, token_entropy double")


def judge(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Measure every text, and keep those whose fertility lies within the bands of their language.

    Base measures: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; ``base_failed`` marks fewer than 50 words, or more than half of the words in
    repeated three-word windows. Fertility, under a public piece vocabulary with byte fallback:
    ``chars_per_token``, ``byte_share`` (tokens that are single bytes) and ``token_entropy`` (of the
    text's tokens, over the greatest that so many tokens can have).

    A band is drawn for each language, or for each script where ``lang`` is null, from the quartiles
    of all its texts that pass the base rules. ``kept`` is false for texts that fail the base rules
    or leave a band; ``reason`` names the first measure that did. A null or empty text has no words
    and fails. Repeated rows are judged alike. ``vocabulary`` is the path of a piece model that
    every executor can read, by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    found = measures(docs, vocabulary).withColumn("band", F.coalesce("lang", "script"))
    found = found.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    found = found.checkpoint()
    quartiles = found.where("not base_failed").groupBy("band").agg(
        *(F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"_{m}") for m in MEASURES)).checkpoint()
    reason = F.when(F.col("base_failed"), "base")
    for m in MEASURES:
        low, high = F.col(f"_{m}")[0], F.col(f"_{m}")[1]
        # Where most texts share one value, small differences are no reason to reject.
        reach = BAND_WIDTH * F.greatest(high - low, F.lit(0.01))
        reason = reason.when((F.col(m) < low - reach) | (F.col(m) > high + reach), m)
    return (found.join(bounded_broadcast(quartiles), "band", "left").withColumn("reason", reason)
            .withColumn("kept", F.col("reason").isNull())
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    "reason", "script", "n_tokens", *MEASURES))
