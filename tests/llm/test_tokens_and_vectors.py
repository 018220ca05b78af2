"""Packing, token files and vector links: exact round trips and brute force."""

import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from martlake.llm import packing, token_files, vector_dedup
from martlake.llm.id_coder import BLOCK_IDS, MAX_ID, decode_ids, encode_ids
from martlake.llm.tokens import TOKENIZER_FILE, TextEncoder, tokenizer_json
from tests.llm.rows import SCHEMA, documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def test_texts_get_the_ids_of_the_library(tokenizer, monkeypatch):
    # Made up: bits that change how their neighbours are read, in any order.
    bits = ["'", "s", "'re", "THE", "h", "H", "\u0331", "I", "\u0307", "e\u0301", "É", "é", "×", "ª", "µ", "ß", "\u212a", "中文",
            "<|endoftext|>", "<|", "|>", " ", " ", "\n", "\t", "\r", "\u00a0", "\u0085", "\x00", "12", "!?", ",", "word", "Word", "don't"]
    rng = random.Random(5)
    texts = [None, "", " ", "\n"] + ["".join(rng.choices(bits, k=rng.randint(0, 14))) for _ in range(3000)]
    wanted = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    for part_bytes in (1, 5000, 8 << 20):
        monkeypatch.setattr("martlake.llm.tokens.SLICE_BYTES", part_bytes)
        got = []
        for rows, ids, offsets in TextEncoder(tokenizer_json()).encode(pa.record_batch({"text": pa.array(texts)}).slice(2)):
            assert len(offsets) == rows.num_rows + 1
            got += [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
        assert got == wanted[2:]


def test_words_are_encoded_once_whatever_their_case_and_signs():
    encoder = TextEncoder(tokenizer_json())
    texts = ["Word, word. WORD! (word)", "Été, été; ÉTÉ"]
    assert sum(len(ids) for _, ids, _ in encoder.encode(pa.record_batch({"text": pa.array(texts)}))) > 0
    assert sorted(piece.as_py().decode() for piece in encoder.known) == sorted(["word", "été", *",.!(;", ")"])


def test_plans_place_every_piece_within_capacity():
    for seed in range(60):
        rng = random.Random(seed)
        capacity = rng.choice([6, 10, 30, 2048])
        counts = Counter(rng.randint(1, capacity) for _ in range(rng.randint(0, 400)))
        plan = packing.plan_sequences(counts, capacity)
        placed = Counter()
        for count, lengths in plan:
            assert count > 0 and 0 < sum(lengths) <= capacity
            placed.update({length: n * count for length, n in Counter(lengths).items()})
        assert placed == counts


def test_packed_pieces_hold_all_ids_without_gaps(spark, tokenizer):
    docs, texts = documents(spark)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, capacity=128, with_ids=True).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        rows = sorted(pieces[i], key=lambda r: r.piece)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for r in rows for x in r.ids] == ids
        assert [r.start for r in rows] == list(range(0, len(ids), 128))
    for spans in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(spans)]
        assert [offset for offset, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 128
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_token_files_give_back_all_ids_in_order(spark, tokenizer, tmp_path, monkeypatch):
    docs, texts = documents(spark)
    token_files.write_token_files(docs, str(tmp_path / "ids"))
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "ids"), with_ids=True).collect()}
    start = 0
    for i, text in sorted(texts.items()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids) == (start, len(ids), ids)
        assert rows[i].ids_crc32 == crc32(np.array(ids, "<u4"))
        start += len(ids)
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_id_coder_round_trips():
    rng = np.random.default_rng(1)
    for n in (0, 1, BLOCK_IDS - 1, BLOCK_IDS, BLOCK_IDS + 1, 3 * BLOCK_IDS + 7):
        for ids in (rng.integers(0, MAX_ID + 1, n), np.zeros(n), np.full(n, MAX_ID), (rng.pareto(0.5, n) * 3).clip(0, 49_000)):
            ids = ids.astype(np.uint32)
            assert np.array_equal(np.concatenate([np.zeros(0, np.uint32), *decode_ids(encode_ids(ids))]), ids)
    with pytest.raises(ValueError):
        encode_ids(np.array([MAX_ID + 1], dtype=np.uint32))


def test_id_coder_learns_how_often_ids_occur():
    rng = np.random.default_rng(3)
    weights = 1 / np.arange(1, 1001)
    weights /= weights.sum()
    # Independent draws: only their frequencies can be learnt.
    ids = rng.choice(rng.permutation(49_000)[:1000], 20 * BLOCK_IDS, p=weights).astype(np.uint32)
    bits = 8 * sum(len(block) for _, block in encode_ids(ids)) / len(ids)
    assert bits < 1.25 * -(weights * np.log2(weights)).sum()


def test_id_coder_learns_from_the_whole_block():
    rng = np.random.default_rng(6)
    # All of 2,000 ids are equally likely, so a run of a few thousand says little about the next.
    ids = rng.choice(rng.permutation(49_000)[:2000], 300_000).astype(np.uint32)
    bits = 8 * sum(len(block) for _, block in encode_ids(ids)) / len(ids)
    assert bits < 1.08 * np.log2(2000)


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 10))
    vectors[100:160] = vectors[:60] + rng.normal(size=(60, 10)) * 0.12
    vectors[160:200] = vectors[0] * rng.uniform(0.5, 2, (40, 1))
    vectors[200:210] = vectors[1]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 10), (902, [None] + [1.0] * 9), (903, [float("nan")] * 10), (904, [float("inf")] * 10), (905, [])]
    got = {r.vec_id: r for r in vector_dedup.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    a, b = np.nonzero((unit @ unit.T >= 0.95) & ~np.eye(300, dtype=bool))
    root = vector_dedup._roots(300, a, b)
    assert [got[i].n_links for i in range(300)] == np.bincount(a, minlength=300).tolist()
    assert [got[i].component_id for i in range(300)] == root.tolist()
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i, _ in odd)
    assert vector_dedup.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_vector_links_cross_any_number_of_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "VECTORS_PER_LIST", 10)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1800, 16))
    vectors[:600] = vectors[0] + rng.normal(size=(600, 16)) * 0.12  # one group, spread over some 60 lists
    vectors[600:900] = vectors[900:1200] + rng.normal(size=(300, 16)) * 0.2
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = {r.vec_id: r for r in vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    a, b = np.nonzero((unit @ unit.T >= 0.95) & ~np.eye(1800, dtype=bool))
    assert [got[i].n_links for i in range(1800)] == np.bincount(a, minlength=1800).tolist()
    assert [got[i].component_id for i in range(1800)] == vector_dedup._roots(1800, a, b).tolist()
