"""Documents ranked by the words they share with a query, weighted by how rare and how frequent they are.

A document is a vector of word impacts, and its score is the inner product with the query's weights.
Each task orders its vectors by length and deals them into buckets, as LEMP does (Teflioudi, Gemulla
and Mykytiuk, 2015). For a query it skips a whole bucket if query and vectors are too short for a score
that still counts, and then every vector that the query's heaviest words rule out. Those left are
scored exactly in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstats.llm.text import slices, utf8, words

#: Queries compared in one pass over the documents, in bytes of their texts.
PASS_BYTES = 16_000_000
#: Vectors ordered by length together, and the most in a bucket.
BLOCK_DOCS, BUCKET_DOCS = 8192, 512
#: In a bucket no vector is shorter than this part of the longest.
SAME_LENGTH = 0.8
#: Part of a query's squared length that its heaviest words make up, which are looked at first.
HEAVY = 0.75
#: Bounds are computed in floating point; this much above them is still looked at.
_SLACK = 1 + 1e-9

_TERM = np.full(256, ord(" "), np.uint8)
for _a, _b in (("0", "9"), ("a", "z")):
    _TERM[ord(_a):ord(_b) + 1] = np.arange(ord(_a), ord(_b) + 1)
_TERM[ord("A"):ord("Z") + 1] = _TERM[ord("a"):ord("z") + 1]
_TERM[128:] = np.arange(128, 256)


def _term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts in order, and where each text begins.

    A term is a run of ASCII letters and digits and of any other characters outside ASCII; only A-Z
    is lower-cased.
    """
    data, bounds = utf8(texts)
    found = words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(_TERM[data])))
    return found.hashes(), found.first


@dataclass
class Vectors:
    """Counts of known terms: ``terms`` and ``counts`` from ``first[i]`` on belong to document i."""

    docs: np.ndarray
    sizes: np.ndarray
    first: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def _vectors(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[Vectors]:
    """Documents as counts of the terms in ``vocabulary`` (sorted hashes), a few megabytes at a time.
    ``sizes`` counts all terms, repeats included."""
    for batch in slices(batches):
        hashes, first = _term_hashes(batch["text"])
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = np.flatnonzero(vocabulary[at] == hashes)
        owner = np.searchsorted(first, known, side="right") - 1
        cells, counts = np.unique(owner * len(vocabulary) + at[known], return_counts=True)
        owner, terms = np.divmod(cells, len(vocabulary))
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        yield Vectors(ids, np.diff(first), np.searchsorted(owner, np.arange(len(ids) + 1)), terms, counts)


def _joined(parts: list[Vectors]) -> Vectors:
    starts = np.cumsum([0, *(len(p.terms) for p in parts)])
    first = np.concatenate([*(p.first[:-1] + s for p, s in zip(parts, starts)), starts[-1:]])
    return Vectors(*(np.concatenate([getattr(p, x) for p in parts]) for x in ("docs", "sizes")), first,
                   *(np.concatenate([getattr(p, x) for p in parts]) for x in ("terms", "counts")))


class Query:
    """A query's weights by term, heaviest first, and the best ``k`` documents found for it so far."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, k: int):
        order = np.argsort(-weights, kind="stable")
        self.terms, self.weights = terms[order], weights[order]
        squares = np.cumsum(self.weights.astype(float) ** 2)
        self.length = math.sqrt(squares[-1])
        self.heavy = int(np.searchsorted(squares, HEAVY * squares[-1])) + 1
        #: Length of the weights after the heavy ones.
        self.rest = math.sqrt(max(0.0, squares[-1] - squares[min(self.heavy, len(squares)) - 1]))
        self.k, self.docs, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The lowest score that still counts; an equal one may win by its doc_id."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.append(self.docs, docs[scores > 0]), np.append(self.scores, scores[scores > 0])
        best = np.lexsort((docs, -scores))[:self.k]
        self.docs, self.scores = docs[best], scores[best]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from each start up to its end, end to end, and where each range begins there."""
    lengths = ends - starts
    at = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - at, lengths), at


def _search(found: Vectors, queries: list[Query], length_norm: np.ndarray, n_terms: int, bucket_docs: int) -> None:
    """Add the best documents of ``found`` to each query."""
    owner = np.repeat(np.arange(len(found.docs)), np.diff(found.first))
    impacts = 1_000_000_000 * found.counts // (1000 * found.counts + 8 * length_norm[owner])
    squares = np.bincount(owner, impacts.astype(float) ** 2, len(found.docs))
    by_length = np.argsort(-squares, kind="stable")
    by_length = by_length[:np.count_nonzero(squares)]
    lengths = np.sqrt(squares[by_length])
    weights, low = np.zeros(n_terms, np.int64), 0
    while low < len(by_length):
        high = min(low + bucket_docs, int(np.searchsorted(-lengths, -SAME_LENGTH * lengths[low], side="right")))
        bucket, own = by_length[low:high], lengths[low:high]
        cells, at = _ranges(found.first[bucket], found.first[bucket + 1])
        place = np.repeat(np.arange(len(bucket)), np.diff(np.append(at, len(cells))))
        by_term = np.argsort(found.terms[cells], kind="stable")
        terms, places, values = found.terms[cells][by_term], place[by_term], impacts[cells][by_term].astype(float)
        for query in queries:
            if query.length * own[0] * _SLACK < query.least:
                continue
            # A vector scores at most what its heavy words give and what the rest could if it pointed
            # the same way as the rest of the query.
            heavy = query.terms[:query.heavy]
            starts, ends = np.searchsorted(terms, heavy), np.searchsorted(terms, heavy, side="right")
            hits, _ = _ranges(starts, ends)
            given = np.bincount(places[hits], values[hits] * np.repeat(query.weights[:query.heavy], ends - starts), len(bucket))
            seen = np.bincount(places[hits], values[hits] ** 2, len(bucket))
            bound = given + query.rest * np.sqrt(np.maximum(own ** 2 * _SLACK - seen, 0))
            left = bucket[bound * _SLACK >= query.least]
            if len(left):
                cells, at = _ranges(found.first[left], found.first[left + 1])
                weights[query.terms] = query.weights
                query.add(found.docs[left], np.add.reduceat(weights[found.terms[cells]] * impacts[cells], at))
                weights[query.terms] = 0
        low = high


def _passes(items: DataFrame, pass_bytes: int) -> Iterator[list[tuple]]:
    """Queries by the passes in which they are compared: ``item_id`` and ``text``."""
    held, size = [], 0
    for row in items.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        if held and size + len(row.text) > pass_bytes:
            yield held
            held, size = [], 0
        held.append(tuple(row))
        size += len(row.text)
    yield held


def rank(docs: DataFrame, items: DataFrame, k: int = 10, *, pass_bytes: int = PASS_BYTES,
         bucket_docs: int = BUCKET_DOCS) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    A term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))`` in each of its places in the item, with N
    documents that have terms and df that have this one. Its impact in a document grows with its count
    and shrinks with the document's length relative to the mean. Scores are whole numbers; equal ones
    rank by doc_id, and a score of 0 doesn't count. Terms are told apart by 64-bit hashes.

    All documents are compared with the items of a pass, ``pass_bytes`` of text; more items take more passes.
    Null and blank texts match nothing. Repeated items count once, and items with one item_id but other
    texts are ranked apart. Repeated documents count each. A document without a doc_id counts in the
    statistics but isn't ranked. Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    found, id_type = None, items.schema["item_id"].dataType.simpleString()
    for number, pass_items in enumerate(_passes(items, pass_bytes)):
        part = _rank_pass(docs, pass_items, k, bucket_docs)
        # As small as the items of a pass.
        names = docs.sparkSession.createDataFrame([(q, i) for q, (i, _) in enumerate(pass_items)], f"_query int, item_id {id_type}")
        part = part.join(F.broadcast(names), "_query").withColumn("_pass", F.lit(number))
        found = part if found is None else found.union(part)
    best = Window.partitionBy("_pass", "_query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _rank_pass(docs: DataFrame, items: list[tuple], k: int, bucket_docs: int) -> DataFrame:
    """The best documents of each task for ``items``."""
    hashes, first = _term_hashes(pa.array([text for _, text in items], pa.string()))
    vocabulary = np.unique(hashes) if len(hashes) else np.zeros(1, np.uint64)

    def count(batches):
        totals = np.zeros(len(vocabulary) + 2, np.int64)
        for part in _vectors(batches, vocabulary):
            totals[:-2] += np.bincount(part.terms, minlength=len(vocabulary))
            totals[-2:] += np.count_nonzero(part.sizes), part.sizes.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["term", "n"])

    totals = np.zeros(len(vocabulary) + 2, np.int64)
    for term, n in docs.mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect():
        totals[term] = n
    n_docs, all_terms = totals[-2:].tolist()
    weight = np.array([int(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in totals[:-2].tolist()], np.int64)
    wanted = []
    for number in range(len(items)):
        counts = Counter(np.searchsorted(vocabulary, hashes[first[number]:first[number + 1]]).tolist())
        terms = np.array([t for t in counts if weight[t]], np.int64)
        if len(terms):
            wanted.append((number, terms, weight[terms] * np.array([counts[t] for t in terms.tolist()], np.int64)))

    def search(batches):
        queries = [Query(terms, weights, k) for _, terms, weights in wanted]
        held: list[Vectors] = []

        def compare():
            found = _joined(held)
            held.clear()
            norm = 25 + np.array([75 * n * n_docs // all_terms for n in found.sizes.tolist()], np.int64)
            _search(found, queries, norm, len(vocabulary), bucket_docs)

        named = (batch.filter(batch["doc_id"].is_valid()) for batch in batches)
        for part in _vectors(named, vocabulary):
            held.append(part)
            if sum(len(p.docs) for p in held) >= BLOCK_DOCS:
                compare()
        if held and all_terms:
            compare()
        for (number, _, _), query in zip(wanted, queries):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(query.docs), number, np.int32)), pa.array(query.docs), pa.array(query.scores)],
                                             ["_query", "doc_id", "score"])

    return docs.mapInArrow(search, "_query int, doc_id bigint, score bigint")
