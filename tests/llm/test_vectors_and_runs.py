"""Hard negatives, periodic runs and languages against brute force, planted cases and held-out accuracy."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabtrail.llm import hard_negatives, language_crf
from cabtrail.llm.hard_negatives import mine_hard_negatives
from cabtrail.llm.labels import fold
from cabtrail.llm.language_crf import fit_languages, label_languages, marginals, train
from cabtrail.llm.periodic_runs import find_periodic_runs, maximal_runs
from tests.llm.helpers import ODD_TEXTS, documents, prose
from tests.support import scale_dir


def _plain_negatives(rows):
    """The definition, over all pairs; rows are (id, label, whole numbers)."""
    out = set()
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, own, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score]
            out |= {(anchor, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(near[:5], 1)}
    return out


@pytest.mark.parametrize("width, spread", [(3, 2), (8, 4), (8, 0)])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, width, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = random.Random(width + spread)
    # A third of all vectors are equal, so many scores tie.
    rows = [(i, rng.randrange(3), [1.0] * width if i % 3 == 0 else [float(rng.randint(-spread, spread)) for _ in range(width)]) for i in range(400)]
    odd = [(1000, 1, None), (1010, None, [1.0] * width), (1020, 1, [float("nan")] * width), (1030, 1, [None] * width), (None, 1, [1.0] * width)]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("score", F.lit("clash"))
    found = mine_hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0, scale=1)
    assert {tuple(r) for r in found.collect()} == _plain_negatives(rows)


def test_hard_negatives_of_uneven_and_missing_vectors(spark):
    rows = [(0, "a", [1.0, 1.0]), (1, "a", [2.0]), (2, "b", [1.9, 5.0]), (3, "b", []), (4, "b", [-1.0])]
    table = spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>")
    found = mine_hard_negatives(table, F.col("vec_id") == 1, scale=10)
    assert [tuple(r) for r in found.collect()] == []
    found = mine_hard_negatives(table.where("vec_id <> 2").unionByName(spark.createDataFrame([(2, "b", [0.9, 5.0])], table.schema)), F.col("vec_id") == 1, scale=10)
    assert [tuple(r) for r in found.collect()] == [(1, 0, 1, 2, 200, 180)]
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def _plain_runs(words, least=12):
    """Every period's longest stretches of agreeing words; the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        agree = [words[i] == words[i + period] for i in range(len(words) - period)]
        start = 0
        for same, group in itertools.groupby(agree):
            size = len(list(group))
            if same and size + period >= max(least, 2 * period):
                found.setdefault((start, size + period), period)
            start += size
    return sorted((start, period, length) for (start, length), period in found.items())


def _repetitive(rng, letters, size):
    words = [rng.randrange(letters) for _ in range(size)]
    if size and rng.random() < 0.6:
        start, period = rng.randrange(size), rng.randint(1, max(1, size // 3))
        words = [words[i] if i < start else words[start + (i - start) % min(period, size - start)] for i in range(size)]
    return words


@pytest.mark.parametrize("least", [2, 12])
def test_runs_match_their_definition(least):
    rng = random.Random(least)
    for _ in range(800):
        words = _repetitive(rng, rng.choice([1, 2, 3, 5]), rng.choice([1, 4, 12, 13, 30, 70]))
        assert [(s, p, n) for s, n, p in maximal_runs(words, least).tolist()] == _plain_runs(words, least)


def test_texts_keep_one_period_of_each_run(spark):
    rng = random.Random(3)
    texts = [*ODD_TEXTS, "a " * 50_000, *(" ".join(f"w{x}" for x in _repetitive(rng, rng.choice([2, 5, 40]), 150)) for _ in range(60))]
    rows = {r.doc_id: r for r in find_periodic_runs(documents(spark, texts, runs="clash")).collect()}
    for i, text in enumerate(texts):
        words = [w for w in (text or "").translate(dict.fromkeys(b"\t\n\v\f\r", " ")).split(" ") if w]
        expected = _plain_runs(words) if i != len(ODD_TEXTS) else [(0, 1, 50_000)]
        assert (rows[i].n_words, [(r.start, r.period, r.length) for r in rows[i].runs]) == (len(words), expected)
        gone = {k for start, period, length in expected for k in range(start + period, start + length)}
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert find_periodic_runs(documents(spark, ["a"]).limit(0)).count() == 0


@pytest.mark.parametrize("block", [2, 3, 32])
def test_word_marginals_match_enumeration(monkeypatch, block):
    monkeypatch.setattr(language_crf, "_BLOCK", block)
    rng = np.random.default_rng(block)
    emission, step = rng.normal(size=(9, 3)), rng.normal(size=(3, 3))
    first = np.array([0, 0, 6, 6, 7, 9])
    chance, pairs = marginals(emission, first, step, count_pairs=True)
    expected = np.zeros((3, 3))
    for a, b in ((0, 6), (6, 7), (7, 9)):
        total, own, both = 0.0, np.zeros((b - a, 3)), np.zeros((3, 3))
        for labels in itertools.product(range(3), repeat=b - a):
            weight = math.exp(emission[np.arange(a, b), labels].sum() + step[labels[:-1], labels[1:]].sum())
            total += weight
            own[np.arange(b - a), labels] += weight
            np.add.at(both, (labels[:-1], labels[1:]), weight)
        assert chance[a:b] == pytest.approx(own / total, abs=1e-6)
        expected += both / total
    assert pairs == pytest.approx(expected, abs=1e-6)


def test_held_out_languages(spark):
    docs = spark.read.parquet(scale_dir("sf0.1") + "/documents.parquet")
    held_out = fold("doc_id", 3) == 1
    model = fit_languages(docs.where(~held_out))
    rows = label_languages(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null").select("lang_pred", "lang").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.98 * len(rows)


def test_switched_and_odd_texts(spark):
    words = {"x": "kami nolu sepa kiro mula".split(), "y": "brecht strund zwolf schtag drengs".split()}
    rng = random.Random(2)
    text = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    model = train([text(lang, 40) for lang in "xy" * 40], list("xy" * 40))
    texts = [text("x", 30) + " " + text("y", 10), text("y", 5_000), None, "", "12 % — 😀", "ж", "a" * 100_000]
    rows = {r.doc_id: r for r in label_languages(documents(spark, texts, score="clash"), model).collect()}
    assert (rows[0].lang_pred, rows[0].word_counts, rows[0].switches) == ("x", [30, 10], 1) and 0.7 < rows[0].score < 0.8
    assert rows[1].lang_pred == "y" and rows[1].word_counts == [0, 5_000]
    assert all((rows[i].lang_pred, rows[i].score) == ("und", 0.0) for i in (2, 3, 4))
    assert rows[5].lang_pred in "xy" and rows[6].lang_pred in "xy"
    nothing = fit_languages(documents(spark, [None, prose(1)], lang="x").withColumn("lang", F.lit(None).cast("string")))
    assert [r.lang_pred for r in label_languages(documents(spark, [prose(1)]), nothing).collect()] == ["und"]
    assert label_languages(documents(spark, ["a"]).limit(0), model).count() == 0
