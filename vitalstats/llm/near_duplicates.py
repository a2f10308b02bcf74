"""Near-duplicate documents by MinHash with tensored tables.

Two small collections of minhash groups are computed per document; every pair of a group from the
first and one from the second is the key of a table. So ``groups`` squared tables need only
``2 * groups`` groups of minhashes, about the square root of what separate tables would take.
Candidates are confirmed on their full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstats.llm.similarity import minhashes, similar_components
from vitalstats.llm.text import mix, shingle_sets, slices, words

#: Minhash groups in each of the two collections, and minhashes in a group. At a similarity of 0.8
#: a pair meets in none of the 64 tables with a probability of 2 * (1 - 0.8^2)^8 = 0.0006.
GROUPS, ROWS = 8, 2
#: Bytes of text handled at a time; their words and shingles take many times as much.
TEXT_BYTES = 500_000


def _table_keys(signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The key of each table, and the group of the first collection in it."""
    groups = signatures.reshape(len(signatures), 2 * GROUPS, ROWS).astype(np.uint64)
    groups = mix((groups[:, :, 0] << np.uint64(32) | groups[:, :, 1]) + np.arange(2 * GROUPS, dtype=np.uint64))
    first, second = groups[:, :GROUPS, None], groups[:, None, GROUPS:]
    keys = mix(first * np.uint64(3) + second)
    return keys.reshape(len(keys), -1), np.broadcast_to(first, keys.shape).reshape(len(keys), -1)


def _features(shingle_words: int):
    def features(batches):
        for batch in slices(batches, limit=TEXT_BYTES):
            found = words(batch["text"])
            sets = shingle_sets(found, found.hashes(fold_case=True), shingle_words)
            sizes = np.array([len(x) for x in sets], np.int64)
            full = np.flatnonzero(sizes)
            keys, signatures = np.zeros((2, len(sets)), np.uint64), [None] * len(sets)
            if len(full):
                values = np.concatenate(sets)
                starts = (np.cumsum(sizes) - sizes)[full]
                keys[0, full] = np.add.reduceat(mix(values), starts)
                keys[1, full] = np.add.reduceat(mix(~values), starts)
                for i, row in zip(full, minhashes(values, starts, 2 * GROUPS * ROWS)):
                    signatures[i] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes), *(pa.array(k.view(np.int64)) for k in keys), pa.array(signatures, pa.binary())],
                ["doc_id", "size", "set_a", "set_b", "signature"])
    return features


def near_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns a row per input row: ``doc_id``, ``n_shingles`` (set size), ``component_id`` (smallest
    doc_id reachable over links, itself included) and ``kept`` (it is that smallest one). A-Z count
    as a-z. A text with fewer words than a shingle is one shingle. Null, empty and blank texts have
    no shingles and are linked with nothing. A row without a doc_id is linked with nothing, has no
    component and is kept. Repeated rows stay as they are. Other columns of ``docs`` are not read.
    """
    docs = docs.select("doc_id", "text")
    marks = docs.mapInArrow(_features(shingle_words), "doc_id bigint, size bigint, set_a bigint, set_b bigint, signature binary").checkpoint()
    classes = (marks.where("size > 0 and doc_id is not null").groupBy("set_a", "set_b")
               .agg(F.min("doc_id").alias("id")).checkpoint())
    items = (marks.join(classes.select(F.col("id").alias("doc_id"), "set_a", "set_b"), ["doc_id", "set_a", "set_b"])
             .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), "size", "signature").checkpoint())

    def sets(batches):
        for batch in slices(batches, limit=TEXT_BYTES):
            found = words(batch["text"])
            full = shingle_sets(found, found.hashes(fold_case=True), shingle_words)
            yield pa.RecordBatch.from_arrays([batch["grp"], batch["id"], pa.array([x.tobytes() for x in full], pa.binary())], ["grp", "id", "payload"])

    def sets_of(ids: DataFrame) -> DataFrame:
        texts = docs.join(ids.withColumnRenamed("id", "doc_id"), "doc_id").select("grp", F.col("doc_id").alias("id"), "text")
        return texts.mapInArrow(sets, "grp bigint, id bigint, payload binary")

    linked = similar_components(items, _table_keys, sets_of, percent)
    classes = classes.join(linked, "id", "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    has_set = F.col("size") > 0
    return (marks.select("doc_id", "size", F.when(has_set, F.col("set_a")).alias("set_a"), F.when(has_set, F.col("set_b")).alias("set_b"))
            .join(classes, ["set_a", "set_b"], "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns."""
    dropped = near_duplicates(docs, **options).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
