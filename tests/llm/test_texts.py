"""Text operators compared with brute-force versions on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from martlake.llm import licenses, line_dedup, minhash, mixing, order_minhash, quality, suffix_dedup
from tests.llm.rows import SCHEMA, documents


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_common_lines_go_from_every_document(spark):
    docs, texts = documents(spark)
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    seen = Counter(k for t in texts.values() for k in {key(x) for x in (t or "").split("\n")})
    got = {r.document.doc_id: r for r in line_dedup.drop_common_lines(docs, min_documents=4, batches=5).collect()}
    assert len(got) == len(texts) and any(r.n_dropped for r in got.values())
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or seen[key(x)] < 4]
        assert (got[i].kept_text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert got[i].document.hash == "h"
    assert line_dedup.drop_common_lines(empty(spark)).count() == 0


def test_strings_of_earlier_documents_are_removed(spark, monkeypatch):
    docs, texts = documents(spark, seed=2)
    monkeypatch.setattr(suffix_dedup, "BLOCK_ROWS_LOG2", 3)  # several blocks
    got = {r.doc_id: r for r in suffix_dedup.drop_repeated_strings(docs).collect()}
    seen, total = {}, 0
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if seen.setdefault(data[k:k + 50], i) < i:
                gone[k:k + 50] = b"\1" * 50
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        total += sum(gone)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(data), sum(gone), spans, kept)
    assert total and len(got) == len(texts)
    assert suffix_dedup.drop_repeated_strings(empty(spark)).count() == 0


def test_suffix_levels_grow_geometrically_and_find_all_repeats():
    import numpy as np
    levels, seen, rng = suffix_dedup.SuffixLevels(), Counter(), np.random.default_rng(1)
    for size in (10, 40, 5, 5, 80, 1, 0, 30):
        batch = np.unique(rng.integers(0, 200, size).astype(np.uint64))
        seen.update(batch.tolist())
        levels.add(batch)
        assert all(len(a) >= 2 * len(b) for a, b in zip(levels.levels, levels.levels[1:]))
    assert levels.repeated().tolist() == sorted(k for k, n in seen.items() if n > 1)


def test_near_duplicates_match_all_pairs(spark):
    docs, texts = documents(spark, seed=3, count=120)
    sets, root = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and root[a] < root[b]:
                    root[b], changed = root[a], True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in texts} and len(set(root.values())) < len(root) - 10
    assert minhash.near_duplicates(empty(spark)).count() == 0


def test_estimates_of_short_similar_texts_pass(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    sets = rng.integers(0, 1 << 63, (5000, 4), dtype=np.uint64) * np.uint64(2) + rng.integers(0, 2, (5000, 4), dtype=np.uint64)
    whole = minhash._signatures(sets.ravel(), np.arange(5001) * 4)[1].tolist()
    part = minhash._signatures(sets[:, :3].ravel(), np.arange(5001) * 3)[1].tolist()  # similarity 0.75
    pairs = spark.createDataFrame(list(zip(whole, part)), "one array<long>, other array<long>")
    assert pairs.filter(minhash._estimate("one", "other") < minhash.MIN_ESTIMATE).count() == 0


def test_licence_phrases_and_notices(spark):
    docs, texts = documents(spark)
    got = {r.document.doc_id: r for r in licenses.scan_licenses(docs.union(docs)).collect()}  # repeated rows
    found = 0
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
        places = sorted((k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words))
                        if words[k:k + len(phrase.split())] == phrase.split())
        row, found = got[i], found + len(places)
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), sorted({x for _, x in places}))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
    assert found >= 3
    # Made-up text: a notice with a word missing and one added.
    changed = "permission is granted free of any charge to any person obtaining a copy of this software"
    row = licenses.scan_licenses(spark.createDataFrame([(1, changed)], "doc_id long, text string")).first()
    assert row.labels == ["mit-text"] and row.base_labels == [] and 0.7 < row.score < 1
    assert licenses.scan_licenses(empty(spark)).count() == 0


def test_mix_meets_targets_and_repeats_itself(spark):
    docs, texts = documents(spark, count=200)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts) and {r.copies for r in rows} <= {0, 1, 2, 3}
    size, taken, longest, target = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.document.text or ""))
        size[r.document.source] += r["size"]
        taken[r.document.source] += r["size"] * r.copies
        longest[r.document.source] = max(longest[r.document.source], r["size"])
        target[r.document.source] = r.target
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6 * sum(size.values())
    assert all(target[s] <= 3 * size[s] + 1e-6 for s in size)
    # A document that is most of its source may not fit into what remains of the budget.
    missed = {s: abs(taken[s] - target[s]) for s in size}
    assert all(missed[s] <= (1 if 4 * longest[s] < size[s] else longest[s]) for s in size)
    assert sum(4 * longest[s] < size[s] for s in size) >= 3
    again = mixing.mix_sources(docs.repartition(5)).collect()
    key = lambda r: (r.document.doc_id, r.copies)
    assert sorted(map(key, rows)) == sorted(map(key, again))
    assert mixing.mix_sources(empty(spark)).count() == 0


def test_budget_takes_long_documents_that_fit():
    import numpy as np
    one_each = np.ones(5, dtype=np.int64)
    assert mixing.fill_budget(np.array([99_000, 99_500, 100_000, 100_500, 101_000]), one_each, 310_000).sum() == 3
    # The longest document would leave no room for another.
    assert mixing.fill_budget(np.array([70_000, 70_001, 100_000]), one_each[:3], 140_001).tolist() == [1, 1, 0]


def test_fingerprints_follow_edits_and_order(spark):
    docs, texts = documents(spark, seed=4)
    got = {r.doc_id: r for r in order_minhash.fingerprint_documents(docs).collect()}
    ids, prints = sorted(texts, reverse=True), {}
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, follower = texts[i] or "", texts[after] or ""
        cut = len(text) // 2
        edited = text[:len(text) - cut] + follower[:cut]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, got[i].fingerprint) == got[i].fingerprint
        assert prints.setdefault(edited, got[i].edited_fingerprint) == got[i].edited_fingerprint
    import pyarrow as pa
    words = [f"word{i * i}" for i in range(400)]  # made up
    straight, back, near = " ".join(words), " ".join(words[::-1]), " ".join(words[:390])
    a, b, c = order_minhash.fingerprints(pa.array([straight, back, near]))[:, None]
    assert order_minhash.likeness(a, c)[0] > 0.8 > 0.7 > order_minhash.likeness(a, b)[0]
    assert order_minhash.fingerprint_documents(empty(spark)).count() == 0


def test_quality_model_ranks_held_out_texts(spark):
    good = [(i, f"the plain sentence number {i} tells a short story about river {i * 7} and its banks.", 1) for i in range(150)]
    bad = [(1000 + i, f"BUY$$$ now*** {i}### cheap%%% offer!!! win$$$ " * 3, 0) for i in range(50)]  # made-up junk
    odd = [(5000, None, 1), (5001, "", 0), (5002, "x " * 3000, None), (None, "text", 1)]
    rows = spark.createDataFrame(good + bad + odd, "doc_id long, text string, quality int")
    model = quality.fit_quality(rows.filter("doc_id IS NULL OR doc_id % 2 = 0"))
    scored = quality.with_score(rows, model).collect()
    assert len(scored) == len(good + bad + odd) and all(0 <= r.score <= 1 for r in scored)
    right = [(r.score >= quality.THRESHOLD) == (r.quality == 1) for r in scored if r.doc_id is not None and r.doc_id < 5000]
    assert sum(right) >= 0.97 * len(right)
    assert not quality.fit_quality(rows.limit(0)).weights.any()


def test_quality_is_learnt_from_words_that_no_statistic_describes(spark):
    # Made-up texts: both kinds look alike but for the words they choose.
    rng = random.Random(8)
    plain = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(200)]
    advert = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(40)]
    rows = [(i, " ".join(rng.choice(advert if i % 3 == 0 and rng.random() < 0.4 else plain) for _ in range(rng.randint(30, 90))), int(i % 3 > 0))
            for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(df.filter("doc_id < 600"))
    held = quality.with_score(df.filter("doc_id >= 600"), model).collect()
    good, bad = ([r.score for r in held if r.quality == kind] for kind in (1, 0))
    assert sum(g > b for g in good for b in bad) > 0.97 * len(good) * len(bad)


def test_rows_without_an_id_link_with_nothing(spark):
    text = "one two three four five six seven"
    rows = [(None, text), (4, text), (2, text), (2, text)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.component_id) for r in got), key=repr) == [(2, 2), (2, 2), (4, 2), (None, None)]
