"""Vector search, whitening and periodic runs against plain calculations on small rows."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from edgeboard.llm import periodic_runs, vector_search
from edgeboard.llm.periodic_runs import COVER, CYCLE, collapse_runs
from edgeboard.llm.vector_search import nearest_vectors
from edgeboard.llm.whitening import whiten_vectors

NAN, INF = float("nan"), float("inf")
ODD = [None, [], [0.0, 0.0, 0.0], [1.0, None, 2.0], [1.0, NAN, 2.0], [INF, 1.0, 2.0]]


def _nearest(queries, rows, k):
    out = {}
    for q, a in queries.items():
        scores = sorted((-float((np.array(a) * np.array(b)).sum()), i) for i, b in rows.items() if i != q and len(a) == len(b))
        out[q] = [(i, -s) for s, i in scores[:k]]
    return out


@pytest.mark.parametrize("small_blocks", [False, True])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, small_blocks):
    if small_blocks:
        for name, value in {"SIDE_BYTES": 4_000, "UNIT_BYTES": 500, "TILE_QUERIES": 7, "TILE_CANDIDATES": 30, "PAIRS": 50}.items():
            monkeypatch.setattr(vector_search, name, value)
    rng = np.random.default_rng(2)
    vectors = {i: (rng.standard_normal(6) * rng.choice([1, 1e-9, 50])).tolist() for i in range(200)}
    vectors |= {200 + i: vectors[3] for i in range(40)}  # copies tie
    vectors |= {300 + i: (np.array(vectors[5]) + 1e-7 * rng.standard_normal(6)).tolist() for i in range(40)}
    vectors |= {400: [1.0, 2.0], 402: [3.0, 1.0]}
    rows = [(i, v, "x") for i, v in vectors.items()] + [(500 + i, v, "x") for i, v in enumerate(ODD)] + [(None, vectors[0], "x"), (0, vectors[0], "y")]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>, score string")
    got = {}
    for r in sorted(nearest_vectors(table.where("vec_id % 3 = 0 or vec_id = 400"), table, "v", "vec_id", 9).collect()):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    expected = _nearest({i: v for i, v in vectors.items() if i % 3 == 0 or i == 400}, vectors, 9)
    assert {q: [i for i, _ in x] for q, x in got.items()} == {q: [i for i, _ in x] for q, x in expected.items()}
    assert all(np.allclose([s for _, s in got[q]], [s for _, s in expected[q]], rtol=1e-12) for q in got)
    assert nearest_vectors(table.where("false"), table, "v", "vec_id", 3).count() == 0
    assert nearest_vectors(table, table.where("false"), "v", "vec_id", 3).count() == 0


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitening_equals_numpy(spark, weigh_copies):
    rng = np.random.default_rng(5)
    spread = rng.standard_normal((3, 3))
    vectors = [(rng.standard_normal(3) @ spread).tolist() for _ in range(300)]
    rows = [*vectors, *[vectors[0]] * 150, *ODD]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "vec_id long, v array<double>, n string")
    out = {r["vec_id"]: r for r in whiten_vectors(table, "v", components=2, weigh_copies=weigh_copies).collect()}
    assert set(out) == {*range(450), 452}
    grid = np.floor(256 * np.array([*rows[:450], [0.0] * 3])).astype(np.int64)
    fitted = grid if weigh_copies else np.unique(grid, axis=0)
    variances, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    white = ((grid - fitted.mean(axis=0)) @ axes / np.sqrt(variances))[:, ::-1][:, :2]
    got = np.array([out[i]["whitened"] for i in [*range(450), 452]])
    signs = np.sign((got * white).sum(axis=0))
    assert np.allclose(got, white * signs, atol=1e-9)
    assert np.allclose(out[0]["explained"], (variances / variances.sum())[::-1][:2])
    assert {r["n"] for r in out.values()} == {len(fitted)} and out[0]["identity_error"] < 1e-9
    apart = len(fitted) * grid - fitted.sum(axis=0)
    assert [out[i]["deviation"] for i in range(450)] == (apart**2).sum(axis=1)[:450].tolist()


def test_whitening_of_little_or_large(spark):
    rows = [(1, [2.0, 5.0]), (2, [2.0, 5.0]), (3, [1.0]), (4, [3.0]), (5, [1e300, 0.0, 1.0]), (6, [-1e300, 0.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>")
    out = {r["vec_id"]: r for r in whiten_vectors(table, "v").collect()}
    assert out[1]["whitened"] == [None, None] and out[1]["explained"] == [None, None] and out[1]["n"] == 1 and out[1]["deviation"] == 0
    assert sorted(out[i]["whitened"][0] for i in (3, 4)) == [-1.0, 1.0] and out[3]["deviation"] == 512**2
    assert out[5]["deviation"] is None and out[5]["n"] == 2
    assert whiten_vectors(table.where("false"), "v").count() == 0


def _runs(words, least, turns):
    seen = {}
    for q in range(1, len(words) // turns + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(least, turns * q):
                seen.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in seen.items())


def test_cover_reaches_all_distances():
    assert {(a - b) % CYCLE for a in COVER for b in COVER} == set(range(CYCLE))


@pytest.mark.parametrize(("least", "turns", "chunk"), [(24, 3, 1 << 21), (10, 3, 40), (2, 2, 1 << 21)])
def test_runs_equal_brute_force(spark, monkeypatch, least, turns, chunk):
    monkeypatch.setattr(periodic_runs, "CHUNK_POINTS", chunk)
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "wort für wort\x1c " * 30, "a " * 40_000]
    for _ in range(150):
        variety = rng.choice([1, 2, 3, 30])
        some = lambda n: [str(rng.randrange(variety)) for _ in range(n)]
        words = some(rng.randrange(60))
        for _ in range(rng.randrange(3)):
            words += (some(rng.randrange(1, 40)) * 9)[: rng.randrange(1, 200)] + some(rng.randrange(3))
        texts.append(rng.choice([" ", "\t", "\n\x0b"]).join(words))
    out = collapse_runs(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string"), least=least, turns=turns)
    for r in out.collect():
        words = [w.decode() for w in (texts[r["doc_id"]] or "").encode().split()]
        expected = [(0, 40_000, 1)] if len(words) == 40_000 else _runs(words, least, turns)
        assert [tuple(x) for x in r["runs"]] == expected and r["n_words"] == len(words)
        assert r["main_run"] == (max(expected, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2])) if expected else None)
        gone = {i for start, length, q in expected for i in range(start + q, start + length)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_of_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "text string")).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(spark.createDataFrame([], "text string"), turns=1)
