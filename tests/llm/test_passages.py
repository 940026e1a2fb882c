"""Repeated passages against a search through all earlier documents."""

from __future__ import annotations

import random

import pytest

from edgeboard.llm import passages


def _brute(rows, length):
    out = []
    for key, text in rows:
        data = (text or "").encode()
        earlier = {d[i : i + length] for k, t in rows if key is None and k is not None or None not in (k, key) and k < key for d in [(t or "").encode()] for i in range(len(d) - length + 1)}
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in earlier:
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((key, runs, kept))
    return out


@pytest.mark.parametrize("batch_bytes", [2_000, 6 << 20])
def test_repeats_equal_brute_force(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr(passages, "BATCH_BYTES", batch_bytes)
    monkeypatch.setattr(passages, "BUCKET_BYTES", 9_000)
    rng = random.Random(4)
    words = ["the", "of", "über", "naïve", "\x00x", "and", "to", "字字", "tion", "ing"]
    text = lambda n: " ".join(rng.choice(words) + str(rng.randrange(30)) for _ in range(n))
    common = [text(12) for _ in range(4)]
    rows = []
    for i in range(120):
        pieces = [text(rng.randrange(1, 30)), rng.choice(common), text(rng.randrange(0, 9)), rng.choice(common)]
        rows.append((rng.randrange(100) * 7, "".join(pieces[: rng.randrange(1, 5)])))
    rows += [(900 + i, rows[3][1]) for i in range(20)] + [rows[5], rows[5], (None, rows[6][1]), (None, common[0])]
    rows += [(1000, None), (1001, ""), (1002, "short"), (1003, "a" * 300), (1004, "a" * 49), (1005, "a" * 50), (1006, "b" * 500)]
    got = passages.without_repeats(spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, node string"))
    found = [(r["doc_id"], len(r["spans"]), bytes(r["kept"])) for r in got.collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    assert sorted(found, key=order) == sorted(_brute(rows, 50), key=order)


def test_no_documents(spark):
    assert passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
