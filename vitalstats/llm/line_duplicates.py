"""Fuzzy line deduplication: character-shingle MinHash, banding, exact Jaccard, union of links."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstats.llm.similarity import components_in_groups, minhashes
from vitalstats.llm.text import distinct, mix, slices

#: Characters in a shingle. Short enough that a line of 60 characters with one changed is still similar.
SHINGLE = 5
#: At a similarity of 0.8 a pair meets in none of the 28 bands of 6 with a probability of 0.0002. Six
#: minima a band keep unrelated lines of one language apart also in a large corpus.
BANDS, ROWS = 28, 6
#: Minima that are kept to compare lines of a band before their sets are. Half of them differ at a similarity
#: of 0.8 with a probability below 0.000001.
COMPARED = 64
#: Bits of a band's key in an entry of a bucket; the rest of its 64 bits name the line.
KEY_BITS = 30
#: Entries of a bucket, about, and those that a task gathers before it deals them into buckets.
BUCKET_ENTRIES, HELD_ENTRIES = 500_000, 2_000_000
#: Places for marks of lines: 16 MB.
MARKS = 2**27 - 39
SLICE_BYTES = 500_000
#: An odd factor and its square modulo 2^64.
_BASE, _SQUARE = (np.uint64(pow(0x9E3779B97F4A7C15, k, 2**64)) for k in (1, 2))


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """The key of each band."""
    bands = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for k in range(ROWS):
        keys = mix(keys * _BASE + bands[:, :, k])
    return keys


def _lines(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The lines of all texts that aren't blank, the text that each is from, and its number there."""
    lines, owner, numbers = [], [], []
    for i, text in enumerate(texts.to_pylist()):
        for k, line in enumerate((text or "").split("\n")):
            if line.strip(" \t\r\x0b\x0c"):
                lines.append(line), owner.append(i), numbers.append(k)
    return lines, np.array(owner, np.int64), np.array(numbers, np.int64)


def _shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of the lines, and where those of each line start and end.

    Between two lines stand hashes that belong to neither. A line shorter than a shingle is filled
    up with zeros.
    """
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    if len(sizes) and sizes.min() < SHINGLE:
        lines = [x.ljust(SHINGLE, "\0") for x in lines]
        sizes = np.maximum(sizes, SHINGLE)
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    # Hashes of 2 and 4 characters make those of 5.
    two = codes[:-1] * _BASE + codes[1:]
    four = two[:-2] * _SQUARE + two[2:]
    ends = np.cumsum(sizes)
    return mix(four[:-1] * _BASE + codes[4:]), ends - sizes, ends - SHINGLE + 1


def _digests(lines: list[str]) -> np.ndarray:
    digests = b"".join(xxhash.xxh3_128_digest(x.encode("utf-8", "surrogatepass")) for x in lines)
    return np.frombuffer(digests, np.int64).reshape(-1, 2)


def _signatures(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """How many shingles each line has, and its minima."""
    values, starts, ends = _shingles(lines)
    own = np.ones(len(values), bool)
    for k in range(SHINGLE - 1):
        own[ends[:-1] + k] = False
    sizes = ends - starts
    # A byte of each minimum is enough: the six of a band tell lines apart, and equal minima stay equal.
    return sizes, mix(minhashes(values[own], np.cumsum(sizes) - sizes, BANDS * ROWS).astype(np.uint64)).astype(np.uint8)


def _names(batches):
    for batch in slices(batches, limit=SLICE_BYTES):
        lines, owner, numbers = _lines(batch["text"])
        yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(owner)), pa.array(numbers), *map(pa.array, _digests(lines).T)],
                                         ["doc_id", "line_no", "line_a", "line_b"])


def _packed(entries: list[np.ndarray], places: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """A row for each bucket, with its entries end to end."""
    place, entry = np.concatenate(places), np.concatenate(entries)
    order = np.argsort(place, kind="stable")
    bounds = np.searchsorted(place[order], np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(bounds))
    offsets = (np.append(bounds[used], bounds[-1]) * 8).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(used), [None, pa.py_buffer(offsets), pa.py_buffer(entry[order])])
    return pa.RecordBatch.from_arrays([pa.array(used), packed], ["bucket", "entries"])


def _cells(buckets: int):
    """Band keys of all lines, dealt into ``buckets``, as entries of 8 bytes: part of the key, then of the line's name."""
    def cells(batches):
        entries, places, held = [], [], 0
        for batch in slices(batches, limit=SLICE_BYTES):
            lines = list(dict.fromkeys(_lines(batch["text"])[0]))
            if not lines:
                continue
            keys = _band_keys(_signatures(lines)[1])
            names = _digests(lines)[:, 0].view(np.uint64) >> np.uint64(KEY_BITS)
            entries.append((keys >> np.uint64(64 - KEY_BITS) << np.uint64(64 - KEY_BITS) | names[:, None]).ravel())
            places.append((keys % np.uint64(2**32) % np.uint64(buckets)).astype(np.uint16).ravel())
            held += keys.size
            if held >= HELD_ENTRIES:
                yield _packed(entries, places, buckets)
                entries, places, held = [], [], 0
        if held:
            yield _packed(entries, places, buckets)
    return cells


def _shared_cells(bucket: pa.Table) -> pa.Table:
    """The entries whose key several lines have; ``grp`` is the key."""
    entries = distinct(np.frombuffer(b"".join(bucket["entries"].to_pylist()), np.uint64))
    keys = entries >> np.uint64(64 - KEY_BITS)
    same = keys[1:] == keys[:-1]
    shared = np.append(same, False) | np.append(False, same)
    groups = keys[shared] << np.uint64(16) | np.uint64(bucket["bucket"][0].as_py())
    names = entries[shared] & np.uint64(2**(64 - KEY_BITS) - 1)
    return pa.table({"grp": groups.view(np.int64), "name": names.view(np.int64)})


def _marks(ids: DataFrame) -> np.ndarray:
    """A bit for each remainder of ``ids`` by ``MARKS``, in at most 16 MB, to pass over most other lines early."""
    words = (ids.select(F.pmod("id", F.lit(MARKS)).alias("at")).groupBy(F.expr("at div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits")).toArrow())
    marks = np.zeros(MARKS // 64 + 1, np.int64)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy()
    return marks.view(np.uint8)


def _marked_lines(marks, stride: int, batches):
    """Ids and lines of each slice that ``marks`` has."""
    for batch in slices(batches, limit=SLICE_BYTES):
        lines, owner, numbers = _lines(batch["text"])
        ids = batch["doc_id"].to_numpy()[owner] * stride + numbers
        at = ids % MARKS
        found = np.flatnonzero(marks.value[at >> 3] >> (at & 7).astype(np.uint8) & 1)
        if len(found):
            yield ids[found], [lines[i] for i in found]


def _line_sets(lines: list[bytes]) -> list[np.ndarray]:
    values, starts, ends = _shingles([x.decode("utf-8", "surrogatepass") for x in lines])
    return [values[a:b] for a, b in zip(starts, ends)]


def repeated_lines(docs: DataFrame, *, percent: int = 80) -> DataFrame:
    """Lines that repeat, exactly or nearly, a line kept elsewhere.

    Returns ``doc_id``, ``line_no`` (from 0, counted over the line feeds of the text), ``kept_doc_id``
    and ``kept_line_no``: the first line, by doc_id and line_no, of its component. Lines are linked
    if the Jaccard similarity of their sets of five-character shingles is ``percent`` or more; a
    shorter line is one shingle, so only equal ones are linked. Blank lines, null and empty texts
    and rows without a doc_id have no lines to compare. A document given twice under one doc_id is
    one document. Other columns of ``docs`` are not read.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    # Lines are numbered doc_id * stride + line_no, in the order in which they are kept.
    feeds = F.length("text") - F.length(F.replace("text", F.lit("\n")))
    most, count = docs.agg(F.max(feeds), F.sum(feeds + 1)).first()
    stride = (most or 0) + 1
    number = (F.col("doc_id") * stride + F.col("line_no")).alias("id")
    lines = docs.mapInArrow(_names, "doc_id bigint, line_no bigint, line_a bigint, line_b bigint")
    classes = lines.select(number, "line_a", "line_b").groupBy("line_a", "line_b").agg(F.min("id").alias("id")).checkpoint()

    buckets = min((count or 0) * BANDS // BUCKET_ENTRIES + 1, 2**16)
    cells = docs.mapInArrow(_cells(buckets), "bucket bigint, entries binary").groupBy("bucket").applyInArrow(_shared_cells, "grp bigint, name bigint")
    # Lines whose names only begin alike come along; their signatures and sets tell them apart.
    members = (cells.join(classes.select("id", F.shiftrightunsigned("line_a", KEY_BITS).alias("name")), "name")
               .select("grp", "id").distinct().checkpoint())

    def marked(ids: DataFrame, take: Callable, schema: str) -> DataFrame:
        marks = docs.sparkSession.sparkContext.broadcast(_marks(ids))
        return docs.mapInArrow(lambda batches: (take(*x) for x in _marked_lines(marks, stride, batches)), schema).dropDuplicates(["id"])

    def signed(ids, lines):
        sizes, signatures = _signatures(lines)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(sizes), pa.array([x[:COMPARED].tobytes() for x in signatures], pa.binary())],
                                          ["id", "size", "signature"])

    def encoded(ids, lines):
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array([x.encode("utf-8", "surrogatepass") for x in lines], pa.binary())], ["id", "payload"])

    def sets_of(ids: DataFrame) -> DataFrame:
        ids = ids.checkpoint()
        return marked(ids, encoded, "id bigint, payload binary").join(ids, "id").select("grp", "id", "payload")

    items = marked(members, signed, "id bigint, size bigint, signature binary").checkpoint()
    linked = components_in_groups(members, items, sets_of, percent, _line_sets, np.uint8)
    kept = classes.join(linked, "id", "left").select("line_a", "line_b", F.coalesce("component", "id").alias("kept"))
    return (lines.select("doc_id", "line_no", number, "line_a", "line_b").join(kept, ["line_a", "line_b"]).where("id != kept")
            .select("doc_id", "line_no", F.expr(f"(kept - pmod(kept, {stride})) div {stride}").alias("kept_doc_id"),
                    F.pmod("kept", F.lit(stride)).alias("kept_line_no")).distinct())


def without_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; a text that loses all lines is empty."""
    dropped = repeated_lines(docs, **options).groupBy("doc_id").agg(F.collect_set("line_no").alias("_dropped"))
    line = F.split("text", "\n", -1)
    kept = F.array_join(F.filter(line, lambda x, i: ~F.array_contains("_dropped", i.cast("bigint"))), "\n")
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(kept)
    return docs.join(dropped, "doc_id", "left").withColumn("text", text).select(docs.columns)
