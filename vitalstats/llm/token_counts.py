"""Tokens per section of a document, from one encoding of the whole text."""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalstats.llm.text import slices, utf8

#: How byte-level BPE vocabularies of this family cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last", "most")


@functools.cache
def _vocabulary(path: str):
    """The encoder of a rank file, and the number of bytes of each token."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def tokens_in_spans(starts: np.ndarray, sizes: np.ndarray, cuts: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens fall to each span between ``cuts`` (ascending, the first is the text's start).

    A token that crosses a cut goes whole to one span: that of its first byte (``first``), of its
    last byte (``last``), or the one with most of its bytes, the earlier if equal (``most``).
    """
    at = np.searchsorted(cuts, starts, side="right") - 1
    if rule != "first":
        last = np.searchsorted(cuts, starts + sizes - 1, side="right") - 1
        crossing = np.flatnonzero(last != at)
        if rule == "last":
            at = last
        else:
            for i in crossing:
                edges = np.clip(cuts[at[i]:last[i] + 2], starts[i], starts[i] + sizes[i])
                if len(edges) == last[i] - at[i] + 1:
                    edges = np.append(edges, starts[i] + sizes[i])
                at[i] += int(np.argmax(np.diff(edges)))
    return np.bincount(at, minlength=len(cuts))


def tokens_by_line(docs: DataFrame, vocabulary: str | None = None, rule: str = "first") -> DataFrame:
    """Token count of every line of every text: ``doc_id``, ``line_no`` (from 0), ``start`` and
    ``end`` (character offsets; a line holds its line feed) and ``n_tokens``.

    A text is encoded once and whole; the tokens' spans are then joined to the spans of the lines,
    so the counts of a document add up to its total. ``rule`` says which line gets a token that
    crosses a line's end (see ``tokens_in_spans``). ``vocabulary`` is the path of a rank file that
    every executor can read, by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR. A
    null or empty text has one line of no tokens. Repeated rows give repeated results. Other columns
    of ``docs`` are not read.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def count(batches):
        encoder, token_sizes = _vocabulary(path)
        for batch in slices(batches):
            data, bounds = utf8(batch["text"])
            before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            feeds = np.flatnonzero(data == 10) + 1
            columns = [[], [], [], [], []]
            for i, text in enumerate(batch["text"].to_pylist()):
                low, high = bounds[i], bounds[i + 1]
                cuts = feeds[np.searchsorted(feeds, low, side="right"):np.searchsorted(feeds, high, side="right")]
                cuts = np.concatenate([[low], cuts])
                if len(cuts) > 1 and cuts[-1] == high:
                    cuts = cuts[:-1]
                sizes = token_sizes[encoder.encode_to_numpy(text)] if text else np.zeros(0, np.int64)
                chars = before[np.append(cuts, high)] - before[low]
                for column, values in zip(columns, (np.full(len(cuts), i), np.arange(len(cuts)), chars[:-1], chars[1:],
                                                    tokens_in_spans(low + np.cumsum(sizes) - sizes, sizes, cuts, rule))):
                    column.append(values)
            own, *rest = map(np.concatenate, columns)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(own)), *(pa.array(x.astype(np.int64)) for x in rest)],
                                             ["doc_id", "line_no", "start", "end", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, line_no bigint, start bigint, end bigint, n_tokens bigint")
