"""Lexical search, phrases and piece encoding, each against a plain version on small invented texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitalstats.llm import collocations, lexical_search, piece_encoding
from vitalstats.llm.piece_encoding import PieceModel

SCHEMA = "doc_id bigint, text string, lang string, n bigint, score string, _query int, phrase string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None, str | None]]:
    """Null, empty, blank, repeated and very long texts among random ones of few words."""
    rng = random.Random(11)
    vocabulary = ["the", "The", "OF", "naïve", "Été", "日本", "x1", "rare", "it's", "a-b", *("".join(rng.choices("abcdef", k=4)) for _ in range(60))]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    text = lambda n: "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ". ", "\n"]) for w in rng.choices(vocabulary, weights, k=n))
    out = [(None, "the of the of", "en"), (-5, None, "en"), (0, "", None), (1, " \n\t.", "en"), (2, "New York City is in New York", None)]
    out += [(10 + k, text(rng.randint(1, 80)), rng.choice(["en", "de", None, ""])) for k in range(300)]
    out += [(1000 + k, "equal words in equal texts", "en") for k in range(40)] + [(1000, "equal words in equal texts", "en")]
    return out + [(9000, text(30_000), "en"), (2**62 + 1, text(50), "de")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with columns whose names also occur inside the operators."""
    return spark.createDataFrame([(*r, 7, "clash", 1, "clash") for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ranked(rows, items, k=10):
    """Scores of every item and document."""
    found = [(i, TERM.findall((t or "").translate(LOWER))) for i, t, *_ in rows]
    df = Counter(x for _, terms in found for x in set(terms))
    n, total = sum(bool(terms) for _, terms in found), sum(len(terms) for _, terms in found)
    out = set()
    for item, text in set(items):
        wanted = Counter(TERM.findall((text or "").translate(LOWER)))
        scores = []
        for i, terms in found:
            if i is not None and terms:
                tf, m = Counter(terms), 25 + 75 * len(terms) * n // total
                scores.append((-sum(c * math.floor(1000 * math.log((2 * n + 2) / (2 * df[x] + 1))) * (10**9 * tf[x] // (1000 * tf[x] + 8 * m))
                                    for x, c in wanted.items()), i))
        out |= {(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0}
    return out


@pytest.mark.parametrize("bucket,passes", [(512, 16_000_000), (7, 40)])
def test_search_equals_all_scores(spark, docs, rows, bucket, passes):
    rng = random.Random(5)
    texts = [t for _, t, _ in rows if t and len(t) < 900]
    items = [(k, rng.choice(texts)) for k in range(30)] + [(50, None), (51, ""), (52, "equal TEXTS"), (52, "equal TEXTS"), (53, "unheard"), (None, "rare rare the")]
    benchmark = spark.createDataFrame(items if passes > 40 else items[-9:], "item_id bigint, text string")
    got = lexical_search.rank(docs, benchmark, pass_bytes=passes, bucket_docs=bucket).collect()
    expected = ranked(rows, items if passes > 40 else items[-9:])
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def plain_phrases(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(found)
            for n in range(1, 5):
                counts[lang].update(tuple(found[i:i + n]) for i in range(len(found) - n + 1))
    out = set()
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        absorbed = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                    if j - i < len(p) and 100 * a >= 80 * frequent[p[i:j]]}
        kept = []
        for p, a in frequent.items():
            if p not in absorbed:
                score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out |= {(lang, r, p.decode(), -a, left, right, totals[lang], -s) for r, (s, a, p, left, right) in enumerate(sorted(kept)[:top], 1)}
    return out


@pytest.mark.parametrize("least,top,counters", [(3, 2000, 1 << 27), (30, 2000, 1 << 15), (2, 25, 1 << 16)])
def test_phrases_equal_plain_counts(docs, rows, least, top, counters):
    got = collocations.collocations(docs, least=least, top=top, counters=counters).collect()
    expected = plain_phrases(rows, least, top)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_equal_the_library(docs, rows):
    model = library()
    expected = sorted((i is not None, i or 0, model.encode(t or "") + [model.eos_id()]) for i, t, _ in rows)
    got = piece_encoding.decode(piece_encoding.encode(docs)).collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.ids) for r in got) == expected
    assert all(r.text == model.decode(r.ids) for r in got)


def test_pieces_of_odd_texts_equal_the_library():
    """Made-up texts of few characters, so that pairs overlap, repeat and lie across words."""
    rng, model = random.Random(3), library()
    own = PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["a" * 5000, "ab" * 3000, " " * 40 + "x" + " " * 17, "▁x▁▁y", "</s> <s><0x41><unk>", "\x00﻿́é", "😀" * 9, "x" * 40_000 + "\n"]
    for letters in ("aabbetwhrsn  ▁\n.,0é日😀", "healthywere inthefacs", "  a\t", "hahwe"):
        texts += ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(4000)]
    ids = own.encode(pa.array(texts))
    assert ids.to_pylist() == [x + [model.eos_id()] for x in model.encode(texts)]
    assert own.decode(ids).to_pylist() == model.decode(ids.to_pylist())


def test_words_remembered_up_to_a_limit(monkeypatch):
    monkeypatch.setattr(piece_encoding, "REMEMBERED_BYTES", 20)
    own, model = PieceModel.__wrapped__(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")), library()
    for text in ("some words here", "other words there", "some words here"):
        assert own.encode(pa.array([text])).to_pylist() == [model.encode(text) + [model.eos_id()]]


def test_null_ids_have_no_text(spark):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [2])], "doc_id bigint, ids array<int>")
    assert [r.text for r in piece_encoding.decode(rows).orderBy("doc_id").collect()] == ["", "", ""]


def test_empty_tables(empty, docs):
    items = empty.select(F.col("doc_id").alias("item_id"), "text")
    for result in (collocations.collocations(empty), piece_encoding.decode(piece_encoding.encode(empty)), lexical_search.rank(empty, items),
                   lexical_search.rank(docs, items), lexical_search.rank(empty, docs.select(F.col("doc_id").alias("item_id"), "text"))):
        assert result.collect() == []
