"""Operators over documents, each against a plain version on small rows with odd cases among them."""

from __future__ import annotations

import itertools
import hashlib
import os
import random
import re
import tracemalloc
import zlib
from types import SimpleNamespace
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitalstats.llm import (decontamination, language_id, line_duplicates, mixing, near_duplicates, quality,
                            sharding, similarity, token_counts, token_files)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, grp string"


def sentence(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    """Invented texts: random ones, exact and near copies, null, empty, blank, short and very long."""
    rng = random.Random(4)
    out: list[tuple[int | None, str | None]] = [(0, None), (1, ""), (2, " \n\t "), (3, "One two"), (4, "one TWO"), (5, "naïve  Ça\n\n日本 語。 ")]
    for k in range(12):
        base = sentence(rng, 60)
        out.append((10 * k + 10, " ".join(base)))
        for copy in range(3):
            changed = list(base)
            for at in rng.sample(range(60), copy * 2):
                changed[at] = "changed"
            out.append((10 * k + 11 + copy, "\n".join([" ".join(changed[:30]), " ".join(changed[30:])])))
    out.append((900, " ".join(sentence(rng, 60_000))))
    out += [(901 + k, "the same words again and again") for k in range(40)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with columns whose names also occur inside the operators."""
    langs, sources = ["en", None, "de"], ["b", "a", None, "c"]
    return spark.createDataFrame([(i, t, langs[(i or 0) % 3], sources[(i or 0) % 4], None, "clash", "clash") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def components(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    root = {i: i for i in sets}
    find = lambda i: i if root[i] == i else find(root[i])
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in sets}


def test_near_duplicates_equal_all_pairs(docs, rows):
    def shingles(text):
        found = WORD.findall((text or "").lower())
        return frozenset(tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()

    sets = {i: shingles(t) for i, t in rows}
    expected = components(sets, 80)
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()}
    assert len(got) == len(rows)


def test_large_groups_are_compared_in_few_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(3)
    base = rng.integers(1, 2**63, 200, dtype=np.uint64)
    other = np.concatenate([base[:140], rng.integers(1, 2**63, 60, dtype=np.uint64)])
    sets = []
    for k in range(2002):
        one = (base if k < 2000 else other).copy()
        one[rng.choice(200, 5, replace=False)] = rng.integers(1, 2**63, 5, dtype=np.uint64)
        sets.append((k, 200, bytes(40), one.tobytes()))
    items = spark.createDataFrame(sets, "id bigint, size bigint, signature binary, payload binary").checkpoint()
    read = spark.sparkContext.accumulator(0)

    def values_of(payloads):
        read.add(len(payloads))
        return [np.frombuffer(x, np.uint64) for x in payloads]

    found = similarity.components_in_groups(items.select(F.lit(7).cast("bigint").alias("grp"), "id"), items,
                                            lambda ids: ids.join(items, "id").select("grp", "id", "payload"), 80, values_of)
    assert {r.id: r.component for r in found.collect()} == {k: 0 if k < 2000 else 2000 for k in range(2002)}
    assert read.value < 3 * len(sets)


def test_repeated_lines_equal_all_pairs(docs, rows):
    sets, places = {}, {}
    for i, text in rows:
        for k, line in enumerate((text or "").split("\n")):
            if WORD.search(line) and i != 900:
                places[len(sets)] = (i, k)
                filled = line.ljust(5, "\0")
                sets[len(sets)] = frozenset(filled[j:j + 5] for j in range(len(filled) - 4))
    expected = {places[a]: places[b] for a, b in components(sets, 80).items() if a != b}
    got = line_duplicates.repeated_lines(docs).collect()
    assert {(r.doc_id, r.line_no): (r.kept_doc_id, r.kept_line_no) for r in got} == expected
    left = {r.doc_id: r.text for r in line_duplicates.without_repeated_lines(docs).collect()}
    assert left[901] == "the same words again and again" and left[902] == "" and left[0] is None


def test_line_with_a_changed_letter_is_repeated(spark):
    """Invented lines of 60 characters."""
    line = "The quick brown fox jumps over the lazy dog near a big river"
    docs = spark.createDataFrame([(1, line), (2, line.replace("over", "ovex")), (3, line[::-1])], "doc_id bigint, text string")
    assert len(line) == 60
    assert [(r.doc_id, r.kept_doc_id) for r in line_duplicates.repeated_lines(docs).collect()] == [(2, 1)]


def test_similar_lines_meet_in_a_band():
    assert (1 - 0.8 ** line_duplicates.ROWS) ** line_duplicates.BANDS < 0.00025


def test_band_keys_take_eight_bytes_and_leave_single_lines_out(spark):
    """Made-up lines of hexadecimal digits: 300 that differ, of which one comes three times and one nearly again."""
    lines = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(300)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join([lines[7], lines[7], lines[9][:-1] + "-"]))], "doc_id bigint, text string").coalesce(1)
    cells = docs.mapInArrow(line_duplicates._cells(3), "bucket bigint, entries binary").checkpoint()
    assert cells.agg(F.sum(F.length("entries"))).first()[0] <= 8 * line_duplicates.BANDS * 303
    shared = cells.groupBy("bucket").applyInArrow(line_duplicates._shared_cells, "grp bigint, name bigint")
    assert 2 <= shared.count() <= 2 * line_duplicates.BANDS and shared.select("name").distinct().count() == 2


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_tokens_by_line_add_up(docs, rows, rule):
    encoder, _ = token_counts._vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    got = token_counts.tokens_by_line(docs, rule=rule).groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.max("end").alias("end")).collect()
    assert {r.doc_id: (r.n, r.end) for r in got} == {i: (len(encoder.encode_ordinary(t or "")), len(t or "")) for i, t in rows}


def test_crossing_tokens_follow_the_rule():
    starts, sizes, cuts = np.array([0, 3]), np.array([3, 4]), np.array([0, 4])
    assert {r: token_counts.tokens_in_spans(starts, sizes, cuts, r).tolist() for r in token_counts.RULES} == {"first": [2, 0], "last": [1, 1], "most": [1, 1]}


def test_token_files_round_trip(docs, rows, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up texts with the tokenizer's own end mark in them.
    marked = ["end <|endoftext|> next", "<|endoftext|>", "a<|endoftext|>b c<|endoftext|>", "x  <|endoftext|>\n <|endof text|>", "word <|endoftext|>word, <|endoftext|> word"]
    rows = rows + [(950 + k, t) for k, t in enumerate(marked)]
    docs = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(rows[-len(marked):], "doc_id bigint, text string"))
    expected, at = {}, 0
    for i, text in sorted(rows):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        expected[i] = (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    got = token_files.token_table(docs, str(tmp_path), sequence=64).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in got} == expected


def test_shards_are_even_and_keep_equal_texts_together(docs, rows):
    got = sharding.shard(docs, 5).toPandas()
    assert dict(zip(got["doc_id"], got["size"])) == {i: len((t or "").encode()) + 1 for i, t in rows}
    assert got.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    totals = got.groupby("shard")["size"].sum()
    # One text is larger than an even shard and has its own; the others are even.
    alone = got.loc[got["doc_id"] == 900, "shard"].item()
    assert len(totals) == 5 and (got["shard"] == alone).sum() == 1
    assert totals.drop(alone).max() - totals.drop(alone).min() < 600


def test_shards_beside_large_texts():
    bins = sharding._fewest_even([1000] + [1] * 1600, 16)
    sizes = [bins.count(k) for k in range(1, 16)]
    assert bins.count(0) == 1 and sum(sizes) == 1600 and max(sizes) - min(sizes[:-1]) <= 1
    assert sharding._fewest_even([9, 8, 7], 2) in ([0, 1, 1], [1, 0, 0])


def test_best_fit_takes_the_tightest_bin():
    rng = random.Random(2)
    sizes = sorted((rng.randint(1, 700) for _ in range(400)), reverse=True)
    room, expected = [], []
    for size in sizes:
        fits = [(left, k) for k, left in enumerate(room) if left >= size]
        if not fits:
            room.append(1000)
            fits = [(1000, len(room) - 1)]
        k = min(fits)[1]
        room[k] -= size
        expected.append(sizes and min(fits)[0] - size)
    bins, left, got = sharding.best_fit(sizes, 1000), {}, []
    for size, k in zip(sizes, bins):
        left[k] = left.get(k, 1000) - size
        got.append(left[k])
    assert got == expected and len(left) == len(room)


def test_mix_meets_targets(docs, rows):
    got = mixing.words_taken(docs, (1.0, 2.0, 3.0), block=16)
    table = got.toPandas()
    assert dict(zip(table["doc_id"], table["size"])) == {i: len(WORD.findall(t or "")) for i, t in rows}
    assert (table["taken"] <= 3 * table["size"]).all()
    assert abs(table["taken"].sum() - table["size"].sum()) <= 4
    for _, own in table.groupby("source_size"):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 1
    assert sorted(got.collect()) == sorted(mixing.words_taken(docs, (1.0, 2.0, 3.0), block=16).collect())
    blocks = mixing.mixed_blocks(docs, (1.0, 2.0, 3.0), block=16).toPandas()
    assert sorted(blocks["doc_id"]) == list(range(len(blocks)))
    assert blocks["text"].map(lambda t: len(WORD.findall(t))).sum() == table["taken"].sum()


def test_slots_are_made_in_many_tasks(spark):
    """Made-up sources; adaptive execution leaves the number of tasks alone."""
    sizes = spark.createDataFrame([("a", 40_000), ("b", 60_000), (None, 500)], "source string, size bigint")
    targets = mixing.source_targets(sizes, (1.0, 2.0)).checkpoint()
    slots = mixing._slots(targets, 2, 1).checkpoint()
    own = slots.groupBy(F.spark_partition_id()).count().collect()
    assert len(own) > 2 and slots.count() == sum(-(-round(r.target) // 2) for r in targets.collect())


def plain_targets(sizes: dict, weights, repeats=3) -> dict:
    """Shares of all words by weight; what a source can't take goes to the others, again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, capped = {s: weights[k % len(weights)] for k, s in enumerate(names)}, set()
    while True:
        rest = sum(sizes.values()) - sum(repeats * sizes[s] for s in capped)
        open_weight = sum(weight[s] for s in names if s not in capped)
        target = {s: repeats * sizes[s] if s in capped else rest * weight[s] / open_weight for s in names}
        over = {s for s in names if s not in capped and target[s] > repeats * sizes[s]}
        if not over:
            return target
        capped |= over


def test_targets_with_sources_at_their_limit(spark):
    for sizes in ({"a": 10, "b": 1000, None: 5, "c": 200}, {"a": 1, "b": 1, "c": 900}, {None: 7}, {"a": 0, "b": 50}):
        table = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
        got = {r.source: r.target for r in mixing.source_targets(table, (1.0, 2.0, 3.0)).collect()}
        assert got == pytest.approx(plain_targets(sizes, (1.0, 2.0, 3.0)))


def test_permutation_is_one(spark):
    for n in (1, 2, 97, 1000):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(5))).collect()
        assert sorted(r[0] for r in got) == list(range(n))


def test_quality_measures(docs, rows):
    for r in quality.judge(docs).collect():
        text = dict(rows)[r.doc_id] or ""
        found = WORD.findall(text)
        windows = list(zip(found, found[1:], found[2:]))
        twice = {w for w in windows if windows.count(w) > 1} if len(windows) < 1000 else set()
        covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(found) < 50) and (not r.base_failed or not r.kept)


def test_fertility_rejects_low_quality(spark):
    """On labelled texts that pass the base rules and had no part in the choice of the band width."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("doc_id % 2 = 1")
    found = quality.judge(spark.read.parquet(f"{folder}/documents.parquet").repartition(8)).where("not base_failed").join(labels, "doc_id")
    rejected = {r.quality: r.share for r in found.groupBy("quality").agg(F.avg((~F.col("kept")).cast("int")).alias("share")).collect()}
    assert rejected[0] > 0.5 and rejected[1] < 0.02


def test_languages_held_out(spark):
    """Invented languages of their own letters and endings, one in another script."""
    rng = random.Random(8)
    make = {"aa": ("bdgn", "a", "am"), "ee": ("ptkr", "e", "est"), "ru": ("бдгн", "о", "ой")}

    def text(lang, n):
        consonants, vowel, end = make[lang]
        return " ".join("".join(rng.choice(consonants) + vowel for _ in range(rng.randint(1, 3))) + end for _ in range(n))

    train = spark.createDataFrame([(text(k, 40), k) for k in make for _ in range(20)] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = language_id.train(train)
    cases = [(i, text(k, 15), k) for i, k in enumerate(list(make) * 10)]
    odd = [(100, None, "und"), (101, "123 !?", "und"), (102, text("aa", 30) + " " + text("ee", 20), "aa")]
    got = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(cases + odd, "doc_id bigint, text string, expected string"), model).collect()}
    assert {i: got[i].lang_pred for i, _, _ in cases + odd} == {i: k for i, _, k in cases + odd}
    assert [(s.lang, s.words) for s in got[102].spans] == [("aa", 30), ("ee", 20)]


def test_viterbi_equals_search_over_all_labels():
    scores = np.random.default_rng(1).normal(size=(7, 2)).astype(np.float32) * 3
    value = lambda path: sum(scores[i, j] for i, j in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))
    assert tuple(language_id.viterbi(scores, np.array([0, 7, 7]), 2.0)) == max(itertools.product(range(2), repeat=7), key=value)


def test_large_batches_take_little_memory():
    """Made-up texts of several MB in one batch; the functions that run in Spark's tasks are called here directly."""
    texts = [" ".join(f"{'abcdefgh'[i % 8]}{'xyz'[k % 3]}word{k * i % 97}" for k in range(300)) for i in range(2500)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    frame = MagicMock()
    frame.sparkSession.sparkContext.broadcast.side_effect = lambda model: SimpleNamespace(value=model)
    scores, candidates = np.zeros((language_id.CELLS, 4), np.float32), np.ones((len(language_id.SCRIPTS), 4), bool)
    language_id.identify(frame, language_id.LanguageModel(list("abcd"), scores, candidates))
    for function in (frame.select.return_value.mapInArrow.call_args[0][0], near_duplicates._features(5)):
        list(function(iter([batch.slice(0, 1)])))
        tracemalloc.start()
        assert sum(found.num_rows for found in function(iter([batch]))) == len(texts)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 50_000_000


def test_benchmark_passages_are_found(spark, rows):
    rng = random.Random(3)
    items = [(k, " ".join(sentence(rng, 20)) + ". " + " ".join(sentence(rng, 4))) for k in range(5)]
    reworded = items[1][1].split()
    reworded[3] = reworded[9] = "other"
    leaks = [(2001, "before " * 70 + items[0][1].upper() + " after" * 30, 0), (2002, " ".join(sentence(rng, 50) + reworded + sentence(rng, 9)), 1), (2003, items[2][1], 2)]
    docs = spark.createDataFrame(rows + [x[:2] for x in leaks], "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items + [(9, None), (10, "")], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()} == {(i, k) for i, _, k in leaks}
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_passages_of_a_large_benchmark_are_found(spark):
    """Invented items, each copied into a document of its own, every other one with changed words."""
    rng = random.Random(6)
    vocabulary = sentence(rng, 4000)
    items = [(k, rng.choices(vocabulary, k=rng.randint(15, 60))) for k in range(1200)]
    docs = []
    for k, item in items:
        copy = list(item)
        for at in rng.sample(range(len(copy)), len(copy) // 6 * (k % 2)):
            copy[at] = "other"
        docs.append((k, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60)) + copy + rng.choices(vocabulary, k=40))))
    benchmark = spark.createDataFrame([(k, " ".join(x)) for k, x in items], "item_id bigint, text string")
    got = decontamination.contaminated(spark.createDataFrame(docs, "doc_id bigint, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(k, k) for k, _ in items}


def test_short_passage_among_rarer_words_is_found(spark):
    """An invented document holds a short item of common words between two long ones of rare words."""
    rare = [" ".join(f"rare{k}x{j}" for j in range(48)) for k in range(2)]
    common = [f"common{j}" for j in range(15)]
    texts = [" ".join([rare[0], *common, rare[1]])] + [" ".join(reversed(common))] * 50 + ["filler"] * 350
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate([*rare, " ".join(common)])), "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()} == {(0, 0), (0, 1), (0, 2)}


def test_common_subsequence():
    a, b = np.array(list(b"abcbdab")), np.array(list(b"bdcaba"))
    assert decontamination.common_subsequence(a, b) == 4


def test_empty_tables(empty):
    model = language_id.train(empty)
    for result in (near_duplicates.near_duplicates(empty), line_duplicates.repeated_lines(empty), token_counts.tokens_by_line(empty),
                   token_files.token_table(empty), sharding.shard(empty, 4), mixing.words_taken(empty, (1.0,)), quality.judge(empty),
                   language_id.identify(empty, model), decontamination.contaminated(empty, empty.select(F.col("doc_id").alias("item_id"), "text"))):
        assert result.collect() == []
