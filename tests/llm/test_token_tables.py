"""Token files, token alignment and hard negatives, compared with brute force on small made-up tables."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from signalwatch.llm import alignment, hard_negatives, range_coder, token_files
from signalwatch.sources.tables import work_path

TEXTS = [None, "", " ", "word", " word", "two  spaces\tand\n\n lines \n", "crlf;\r\nends)\r\n", "a\x1cb \x1c c", "▁ sign", "ä" * 500, "<|endoftext|> </s>",
         "x" * 3000, "repeated words " * 400, "repeated words " * 400, " no-break   ", "😀 emoji 中文", "\x00 nul"]


@pytest.fixture(scope="module")
def tokenizers():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def documents(spark):
    # Columns named like the operators' own outputs must not disturb them; one id is repeated and one missing.
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(3, "again", "x", 1), (None, "nameless", "x", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, links string, n_tokens int").repartition(3)


@pytest.mark.parametrize("length", [0, 1, 2, 63, 64, 65, 4095, 4096, 4097, 20000])
@pytest.mark.parametrize("kinds", [1, 2, 50, 1 << 32])
def test_coded_ids_come_back(length, kinds):
    ids = (np.random.default_rng(length).random(length) ** 3 * kinds).astype(np.uint32)
    assert range_coder.decode_blocks(range_coder.encode_blocks(ids)).tolist() == ids.tolist()


def test_predictable_ids_take_little_room():
    pattern = np.random.default_rng(1).integers(0, 50000, 300).astype(np.uint32)
    ids = np.tile(pattern, 200)
    assert len(range_coder.encode_blocks(ids)) < ids.nbytes / 10


def test_blocks_are_independent_and_checksummed():
    ids = np.random.default_rng(2).integers(0, 900, 3 * range_coder.BLOCK_TOKENS).astype(np.uint32)
    data = range_coder.encode_blocks(ids)
    ends = range_coder.block_ends(data)
    assert len(ends) == 3
    assert range_coder.decode_blocks(data[ends[0]:ends[1]]).tolist() == ids[range_coder.BLOCK_TOKENS:2 * range_coder.BLOCK_TOKENS].tolist()
    damaged = bytearray(data)
    damaged[ends[0] + 40] ^= 1
    with pytest.raises(ValueError):
        range_coder.decode_blocks(bytes(damaged))
    with pytest.raises(ValueError):
        range_coder.decode_blocks(data[:-1])


def test_token_files_hold_every_document_in_order(spark, documents, tokenizers):
    path = work_path(spark, "tokens")
    token_files.write_token_files(documents, path, tokenizers[0], end_id=7)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizers[0])
    expected = sorted((r["doc_id"] is not None, r["doc_id"] or 0, tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [7]) for r in documents.collect())
    tokens = [np.frombuffer(r["tokens"], "<u4").tolist() for r in found]
    assert sorted((r["doc_id"] is not None, r["doc_id"] or 0, t) for r, t in zip(found, tokens)) == expected
    assert [r["doc_id"] for r in found] == [None, 0, 1, 2, 3, 3, *range(4, len(TEXTS))]
    assert [r["start"] for r in found] == np.cumsum([0, *map(len, tokens)])[:-1].tolist()


def test_no_documents_give_no_tokens(spark, documents, tokenizers):
    path, none = work_path(spark, "tokens"), documents.where("doc_id < 0")
    token_files.write_token_files(none, path, tokenizers[0])
    assert token_files.read_token_files(spark, path).count() == 0
    aligned = none.select("doc_id", alignment.align_tokens("text", *tokenizers).alias("t")).select("doc_id", "t.*")
    assert alignment.link_counts(aligned, alignment.link_type(*tokenizers)).count() == 0


def test_groups_begin_after_common_ends():
    for seed in range(200):
        draw = random.Random(seed)
        size, share = draw.randint(1, 90), draw.choice([0.2, 0.6, 0.95])
        a, b = ([i for i in range(1, size) if draw.random() < share] + [size] for _ in range(2))
        common = [0, *sorted(set(a) & set(b))[:-1]]
        firsts = alignment.first_tokens(a, b)
        assert [[0 if c == 0 else ends.index(c) + 1 for c in common] for ends in (a, b)] == list(firsts)


def aligned_by_brute_force(text, byte_level, pieces, token_bytes):
    """Groups and links of one text, from which bytes each token covers."""
    if not text:
        return "", []
    sides, whole = [], (" " + text).encode()
    for name, ids, data in zip("ab", (byte_level.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)), token_bytes):
        if b"".join(data[i] for i in ids) != whole:
            return "", []
        sides.append([(i, at) for at, i in enumerate(ids) for _ in data[i]])
    groups, links, at = [[[], []]], [], 0
    for (a, i), (b, j) in zip(*sides):
        if at and i != last[0] and j != last[1]:
            groups.append([[], []])
        if not at or i != last[0]:
            groups[-1][0].append(str(a))
        if not at or j != last[1]:
            groups[-1][1].append(str(b))
        if not at or (i, j) != last:
            links.append((a, b))
        last, at = (i, j), at + 1
    return ";".join(",".join(a) + "|" + ",".join(b) for a, b in groups), links


def test_alignment_and_link_counts_equal_brute_force(spark, documents, tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK", 64)
    both = alignment.aligner(*tokenizers)
    byte_level, pieces = Tokenizer.from_file(tokenizers[0]), SentencePieceProcessor(model_file=tokenizers[1])
    byte_level.encode_special_tokens = True
    expected = {}
    for r in documents.collect():
        expected[r["doc_id"], r["text"]] = aligned_by_brute_force(r["text"], byte_level, pieces, (both.a.token_bytes, both.piece_bytes))
    counts = Counter(pair for _, links in expected.values() for pair in set(links))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    rows = documents.select("doc_id", "text", alignment.align_tokens("text", *tokenizers).alias("t")).select("doc_id", "text", "t.*")
    found = alignment.link_counts(rows, alignment.link_type(*tokenizers)).collect()
    assert len(found) == len(expected)
    for r in found:
        groups, links = expected[r["doc_id"], r["text"]]
        assert bytes(r["groups"]).decode() == groups
        assert r["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert (r["n_links"], r["count_sum"]) == (len(links), sum(counts[p] for p in links))
        assert r["n_best"] == sum(counts[p] == highest[p[0]] for p in links)
        assert r["n_links"] == r["n_a"] + r["n_b"] - r["n_groups"]


def test_aligned_texts_come_in_chunks_of_bounded_size(spark, documents, tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK", 64)
    aligned = documents.coalesce(1).select(alignment.align_tokens("text", *tokenizers).alias("t")).select("t.*")
    sizes = {}
    for chunk, links in aligned.select("chunk", "links").collect():
        sizes.setdefault(chunk, []).append(len(links))
    assert len(sizes) > 1
    assert all(sum(links[:-1]) <= 64 for links in sizes.values())


def negatives_by_brute_force(rows):
    best = {}
    for i, label, v in rows:
        if None not in (i, label, v) and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v):
            best[i] = min(best.get(i, (label + 1, [])), (label, [math.floor(256 * x) for x in v]))
    ids = sorted(best)
    for anchor in (i for i in ids if i % 10 == 0):
        label, v = best[anchor]
        score = {i: sum(map(int.__mul__, v, best[i][1])) for i in ids if i != anchor}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in ranked if best[i][0] == label][:5]:
            close = [i for i in ranked if best[i][0] != label and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]]
            yield from ((anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(close[:3], 1))


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "STRIDE", 16)
    monkeypatch.setattr(hard_negatives, "ROWS", 64)
    random_numbers = np.random.default_rng(4)
    centres = random_numbers.normal(size=(6, 8))
    rows = [(i, int(random_numbers.integers(4)), (centres[i % 6] + 0.5 * random_numbers.normal(size=8)).tolist()) for i in range(600)]
    # A third of all rows are copies of one vector.
    rows += [(i, i % 2, rows[5][2]) for i in range(600, 900)] + [(900, 1, [0.0] * 8), (910, 9, rows[7][2])]
    rows += [(920, None, [1.0] * 8), (930, 1, None), (940, 1, [math.nan] * 8), (950, 1, [None] * 8), (960, 1, [1.0]), (970, 1, []), (None, 1, [1.0] * 8), rows[3], rows[10]]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, label int, embedding array<double>, rank string").repartition(3)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, anchor_block=40)
    assert sorted(map(tuple, found.collect())) == sorted(negatives_by_brute_force(rows))
    assert hard_negatives.hard_negatives(table.where("vec_id < 0"), F.lit(True)).count() == 0
