"""Importance resampling against a plain rewrite of its rules."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from martlake.llm import importance
from tests.llm.rows import SCHEMA, documents, texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _buckets(text, max_run=2, buckets=10_000):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    runs = [" ".join(words[i:i + n]) for n in range(1, max_run + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % buckets for r in runs]


def _ranks(docs, target, percent=25, min_words=20):
    source = Counter(b for _, t in docs for b in _buckets(t)[1])
    wanted = Counter(b for t in target for b in _buckets(t)[1])
    big, small = source.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (big + 10_000) / ((source[b] + 1) * (small + 10_000))))
            for b in range(10_000)]
    rows = []
    for i, text in docs:
        words, found = _buckets(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((i, words, len(found), weight, score))
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    drawn = able[:percent * len(able) // 100]
    return rows, [(r[0], n) for n, r in enumerate(drawn, 1)]


@pytest.mark.parametrize("max_run", [1, 2, 4])
def test_runs_have_the_buckets_of_their_text(max_run):
    rows = [t or "" for t in texts()] + ["w" * 33 + " " + "é" * 40 + " A-b", "z" * 500 + "!" + "y" * 64, "a", "", "b"]
    data = np.frombuffer("".join(rows).encode(), dtype=np.uint8)
    offsets = np.cumsum([0] + [len(r.encode()) for r in rows])
    got = [[] for _ in rows]
    for bucket, text in importance.run_buckets(data, offsets, max_run, 997):
        for b, t in zip(bucket.tolist(), text.tolist()):
            got[t].append(b)
    assert got == [_buckets(r, max_run, 997)[1] for r in rows]


def test_scores_and_ranks_follow_the_rules(spark):
    docs, rows = documents(spark)
    extra = [(None, rows[3]), (7, rows[7]), (7, rows[7])]
    docs = docs.unionByName(spark.createDataFrame([(i, t) for i, t in extra], "doc_id long, text string"), allowMissingColumns=True)
    every = list(rows.items()) + extra
    target = [rows[0], rows[7], None, ""]
    expected, drawn = _ranks(every, target)
    table = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    got = importance.rank_by_target(docs, table).collect()
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(expected, key=repr)
    assert sorted(((r.doc_id, r["rank"]) for r in got if r["rank"] is not None), key=lambda r: r[1]) == drawn


def test_ties_and_repeated_rows_fill_the_draw_exactly(spark, monkeypatch):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(i // 3, text) for i in range(120)], "doc_id long, text string")
    monkeypatch.setattr(importance, "_noise", lambda seed: importance.F.lit(0))
    got = importance.rank_by_target(docs, docs).filter("rank IS NOT NULL").orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 31)) and [r.doc_id for r in got] == [i // 3 for i in range(30)]
    none = importance.rank_by_target(spark.createDataFrame([], SCHEMA), docs)
    assert none.count() == 0 and none.columns[-1] == "rank"
    assert importance.rank_by_target(docs, docs.limit(0), min_words=31).filter("rank IS NOT NULL").count() == 0
