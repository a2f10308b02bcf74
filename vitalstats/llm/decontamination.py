"""Benchmark decontamination by latent semantic retrieval.

Passages of the benchmark become TF-IDF vectors, with document frequencies from the whole corpus. A
distributed randomised SVD of them gives a latent space, in which every window of every document is
compared with every passage. Pairs of high cosine are then aligned word by word, which also finds
paraphrases: the longest common subsequence, and whether the passage's answer stands there too.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstats.llm.text import slices, words

#: Words are counted in this many cells by their hash.
CELLS = 1 << 18
#: A window is two steps long; windows overlap by a step.
STEP_WORDS = 24
ITERATIONS = 2
#: The latent space has a dimension for each passage, as one that it has no room for would not be
#: found. So a larger benchmark is searched in several passes of about this many passages, each in a
#: space of its own. Only a single item longer than MAX_RANK passages gets fewer dimensions.
PASSAGES, MAX_RANK = 1000, 1500
#: Low enough for a short passage of common words in a window of rare ones.
MIN_COSINE = 0.3
#: Share of a passage's words that must follow each other in a document, in order, with and without
#: its answer.
SHARE_WITH_ANSWER, SHARE_ALONE = 0.65, 0.8
#: Bytes of benchmark text held in each task at a time; more text takes several passes too.
BENCHMARK_BYTES = 32_000_000


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(46)).astype(np.int64)


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each word cell over all texts.

    One number per cell and task is shuffled, and one per cell reaches the driver.
    """

    def count(batches):
        seen, n = np.zeros(CELLS, np.int64), 0
        for batch in slices(batches):
            found = words(batch["text"])
            cells = _cells(found.hashes(fold_case=True)) + np.repeat(np.arange(batch.num_rows) * CELLS, np.diff(found.first))
            seen += np.bincount(np.unique(cells) % CELLS, minlength=CELLS)
            n += batch.num_rows
        cells = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"cell": np.append(cells, -1), "n": np.append(seen[cells], n)})

    counts = docs.select("text").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = counts.set_index("cell")["n"]
    n = int(counts.get(-1, 0))
    found = np.zeros(CELLS)
    found[counts.index[counts.index >= 0]] = counts[counts.index >= 0]
    return np.log((n + 1) / (found + 0.5)).clip(0.01).astype(np.float32)


def _parts(n_words: np.ndarray) -> np.ndarray:
    """How many passages an item of so many words is cut into."""
    return np.where(n_words > 0, np.maximum(np.rint(n_words / (2 * STEP_WORDS)), 1), 0).astype(np.int64)


def _passages(batch: pa.RecordBatch, weights: np.ndarray):
    """For each passage of up to two steps: its item, and the cells and unit TF-IDF values of its words."""
    found = words(batch["text"])
    cells = _cells(found.hashes(fold_case=True))
    for i, (a, b, parts) in enumerate(zip(found.first[:-1], found.first[1:], _parts(np.diff(found.first)))):
        for part in np.array_split(cells[a:b], parts) if parts else ():
            own, n = np.unique(part, return_counts=True)
            values = n * weights[own]
            yield i, own, values / np.linalg.norm(values)


def _count_passages(benchmark: DataFrame) -> int:
    def count(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict({"n": [int(_parts(np.diff(words(batch["text"]).first)).sum())]})

    return benchmark.select("text").mapInArrow(count, "n bigint").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def latent_space(benchmark: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Randomised SVD of the benchmark's TF-IDF passages: the word cells in use, and their vectors.

    Each iteration multiplies the basis by the passage matrix and its transpose in Spark tasks and
    sums the products by cell; the driver only makes the sum orthonormal. Its size is bounded by
    ``CELLS`` times ``MAX_RANK``, whatever the number of passages.
    """
    context = benchmark.sparkSession.sparkContext

    def used(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict({"cell": np.unique(_cells(words(batch["text"]).hashes(fold_case=True)))})

    cells = np.sort(benchmark.mapInArrow(used, "cell bigint").distinct().toPandas()["cell"].to_numpy(np.int64))
    rank = min(_count_passages(benchmark), len(cells), MAX_RANK)
    basis = np.random.default_rng(3).normal(size=(len(cells), rank)).astype(np.float32)
    for _ in range(ITERATIONS + 1 if rank else 0):
        shared = context.broadcast((np.linalg.qr(basis)[0], cells, weights))

        def multiply(batches):
            basis, cells, weights = shared.value
            out = np.zeros_like(basis)
            for batch in slices(batches):
                for _, own, values in _passages(batch, weights):
                    at = np.searchsorted(cells, own)
                    out[at] += np.outer(values, values @ basis[at])
            full = np.flatnonzero(out.any(axis=1))
            for low in range(0, len(full), 4096):
                part = full[low:low + 4096]
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([x.tobytes() for x in out[part]], pa.binary())], ["row", "values"])

        def add(rows: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(x.as_py(), np.float32) for x in rows["values"])
            return pa.table({"row": rows["row"][:1], "values": pa.array([total.tobytes()], pa.binary())})

        schema = "row bigint, values binary"
        summed = benchmark.mapInArrow(multiply, schema).groupBy("row").applyInArrow(add, schema).toPandas()
        basis = np.zeros_like(basis)
        if len(summed):
            basis[summed["row"]] = np.frombuffer(b"".join(summed["values"]), np.float32).reshape(len(summed), -1)
    return cells, np.linalg.qr(basis)[0].astype(np.float32) if rank else basis


@dataclass
class Benchmark:
    """What a task needs to search: items with their words, unit vectors of the passages in the latent
    space, and the row of each word cell in ``basis``, which holds a word's weighted part in the
    latent space (the last row, of zeros, is for cells that no passage uses)."""

    ids: list[int]
    words: list[np.ndarray]
    places: list[dict[int, int]]
    answers: list[np.ndarray]
    owner: np.ndarray
    latent: np.ndarray
    row: np.ndarray
    basis: np.ndarray

    @functools.cached_property
    def uses(self) -> np.ndarray:
        """Whether an item (row) has a word of a row of ``basis`` (column)."""
        out = np.zeros((len(self.words), len(self.basis)), bool)
        for item, own in zip(out, self.words):
            item[self.row[_cells(own)]] = True
        return out


def _answer(found, hashes: np.ndarray, a: int, b: int) -> np.ndarray:
    """The last sentence of an item, or its last three words if it has one sentence."""
    stops = [k for k in range(a, b - 1) if found.data[found.ends[k] - 1] in b".?!:"]
    return hashes[stops[-1] + 1:b] if stops else hashes[max(a, b - 3):b]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def _load(items: pa.Table, weights: np.ndarray, cells: np.ndarray, basis: np.ndarray) -> Benchmark:
    batch = items.combine_chunks().to_batches()[0]
    found = words(batch["text"])
    hashes = found.hashes(fold_case=True)
    spans = list(zip(found.first[:-1], found.first[1:]))
    latent = [(i, _unit(values @ basis[np.searchsorted(cells, own)])) for i, own, values in _passages(batch, weights)]
    row = np.full(CELLS, len(cells), np.int64)
    row[cells] = np.arange(len(cells))
    return Benchmark(batch["item_id"].to_pylist(), [hashes[a:b] for a, b in spans], [_places(hashes[a:b]) for a, b in spans],
                     [_answer(found, hashes, a, b) for a, b in spans], np.array([i for i, _ in latent], np.int64), np.array([x for _, x in latent], np.float32).reshape(len(latent), basis.shape[1]),
                     row, np.vstack([basis * weights[cells, None], np.zeros((1, basis.shape[1]), np.float32)]))


def _places(words: np.ndarray) -> dict[int, int]:
    """For each word, a number with a bit for every place where it stands."""
    places: dict[int, int] = {}
    for i, x in enumerate(words.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    return places


def common_subsequence(a: np.ndarray, b: np.ndarray, places: dict[int, int] | None = None, least: float = 0) -> int:
    """Length of the longest common subsequence, a machine word of ``a`` at a time (Hyyrö, 2004).

    ``places`` are those of ``a``, if they are known. The result is 0 if fewer than ``least`` of the
    words of ``a`` stand in ``b`` in any order.
    """
    places = _places(a) if places is None else places
    met = list(filter(None, map(places.get, b.tolist())))
    if len(met) < least or functools.reduce(operator.or_, met, 0).bit_count() < least:
        return 0
    full = (1 << len(a)) - 1
    state = full
    for at in met:
        both = state & at
        state = (state + both | state - both) & full
    return len(a) - state.bit_count()


def _contains(part: np.ndarray, whole: np.ndarray) -> bool:
    starts = np.flatnonzero(whole[:len(whole) - len(part) + 1] == part[0]) if len(part) <= len(whole) else []
    return any(np.array_equal(whole[s:s + len(part)], part) for s in starts)


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first and last word of each window over texts whose words begin at ``first``."""
    counts = np.diff(first)
    n = np.where(counts > 0, np.maximum(-(-counts // STEP_WORDS) - 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), n)
    starts = first[text] + STEP_WORDS * (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
    return text, starts, np.minimum(starts + 2 * STEP_WORDS, first[text + 1])


def _search(batch: pa.RecordBatch, held: Benchmark):
    found = words(batch["text"])
    hashes = found.hashes(fold_case=True)
    rows = held.row[_cells(hashes)]
    text, starts, ends = _windows(found.first)
    # Only words that passages use can be common.
    used = rows < len(held.basis) - 1
    known, known_rows, before = hashes[used], rows[used], np.concatenate([[0], np.cumsum(used)])
    best: dict[tuple[int, int], tuple] = {}
    for low in range(0, len(text), 500):
        own = np.arange(low, min(low + 500, len(text)))
        # Each step is summed once for the two windows that it is in, over the words that passages use.
        second = starts[own] + STEP_WORDS
        steps = np.unique(np.concatenate([starts[own], second[second < ends[own]]]))
        span = slice(steps[0], ends[own[-1]])
        vectors = held.basis[np.append(rows[span][used[span]], len(held.basis) - 1)]
        places = before[steps] - before[steps[0]]
        sums = np.add.reduceat(vectors, places)
        sums[np.diff(np.append(places, len(vectors) - 1)) == 0] = 0
        at = np.searchsorted(steps, starts[own])
        latent = sums[at]
        latent[second < ends[own]] += sums[at[second < ends[own]] + 1]
        cosine = _unit(latent) @ held.latent.T
        for w, p in zip(*np.nonzero(cosine >= MIN_COSINE)):
            i, item = text[own[w]], held.owner[p]
            if (i, item) in best and best[i, item][1] == 1:
                best[i, item] = max(best[i, item][0], float(cosine[w, p])), *best[i, item][1:]
                continue
            passage = held.words[item]
            n = len(passage)
            a, b = max(found.first[i], starts[own[w]] - n), min(found.first[i + 1], ends[own[w]] + n)
            a_known, b_known = before[a], before[b]
            # Words can't follow each other in order if there are too few of them in any order.
            if np.count_nonzero(held.uses[item][known_rows[a_known:b_known]]) < SHARE_WITH_ANSWER * n:
                continue
            share = common_subsequence(passage, known[a_known:b_known], held.places[item], SHARE_WITH_ANSWER * n) / n
            if share >= SHARE_WITH_ANSWER:
                answer = _contains(held.answers[item], hashes[a:b])
                if share >= SHARE_ALONE or answer:
                    best[i, item] = max(best.get((i, item), (0,)), (float(cosine[w, p]), share, answer), key=lambda x: x[1:])
    return best


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark passage, whole or reworded.

    Returns a row per document and item: ``doc_id``, ``item_id``, ``cosine`` (of the best window, in
    the latent space), ``common_share`` (of the item's words that the document has in the same order)
    and ``answer_found``. A-Z count as a-z. Null and blank texts and items match nothing; so does
    everything if either table is empty. Repeated rows of documents give one result. Other columns
    are not read.
    """
    docs, benchmark = docs.select("doc_id", "text"), benchmark.select("item_id", "text").where("text is not null").checkpoint()
    weights = word_weights(docs)
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(size // BENCHMARK_BYTES + 1, -(-_count_passages(benchmark) // PASSAGES))
    schema = "doc_id bigint, item_id bigint, cosine double, common_share double, answer_found boolean"
    found = None
    for k in range(passes):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        items = own.toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(_load(items, weights, *latent_space(own.select("text"), weights))) if items.num_rows else None

        def search(batches, shared=shared):
            for batch in slices(batches) if shared else ():
                best = _search(batch, shared.value)
                if best:
                    ids, items = batch["doc_id"], shared.value.ids
                    cosine, share, answer = zip(*best.values())
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array([i for i, _ in best])), pa.array([items[j] for _, j in best], pa.int64()), pa.array(cosine), pa.array(share), pa.array(answer)],
                        ["doc_id", "item_id", "cosine", "common_share", "answer_found"])

        own = docs.mapInArrow(search, schema)
        found = own if found is None else found.union(own)
    return found.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("common_share").alias("common_share"), F.max("answer_found").alias("answer_found"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    return docs.join(contaminated(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
