"""Operators on texts, compared with brute force on small tables made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from signalwatch.llm import bpe, decontamination, language_id, quality, sampling, simhash, suffix_dedup, toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sta", "vo") for b in ("ren", "dal", "tis", "mo", "per", "gan")]


def prose(seed, words=120):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def odd_texts():
    """Null, empty, blank and very long texts, copies, near copies and shared passages."""
    base, passage = prose(1), prose(2, 90)
    texts = [None, "", " \n\t ", "é" * 300, base, base, base + " more", base.upper(), prose(3) + passage, passage + prose(4),
             "a" * 900, "ab" * 700, prose(5, 12000), prose(6), "one", "one", prose(7)[:399], prose(7)[:400], prose(7)[:401]]
    return list(enumerate(texts, 10))


@pytest.fixture(scope="module")
def documents(spark, odd_texts):
    # Columns named like the operators' own outputs must not disturb them.
    rows = [(i, t, "x", 1) for i, t in odd_texts]
    return spark.createDataFrame(rows, "doc_id bigint, text string, tokens string, print int").repartition(3)


@pytest.fixture(scope="module")
def no_documents(documents):
    return documents.where("doc_id < 0")


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_tokens_equal_tiktoken_and_decode_to_the_text(spark, documents, odd_texts, rank_file):
    ranks = bpe.read_ranks(spark, rank_file)
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r["doc_id"]: r for r in bpe.token_table(spark, documents, rank_file).collect()}
    for i, text in odd_texts:
        expected = reference.encode_ordinary(text or "")
        assert np.frombuffer(found[i]["tokens"], "<u4").tolist() == expected
        assert found[i]["n_tokens"] == len(expected)
        assert bytes(found[i]["decoded"]) == (text or "").encode()


@pytest.mark.parametrize("signs", ["ab", "=-_ #", "éñß中", "aeinrst'", "0123", "\n\t "])
def test_joined_halves_equal_one_merge(rank_file, signs):
    ranks = bpe.read_ranks(None, rank_file)
    encoder = bpe.TreeEncoder(ranks)
    reference = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    for seed in range(60):
        text = "".join(random.Random(seed).choices(signs, k=5 + 7 * seed))
        assert encoder.encode(text.encode()) == reference.encode_ordinary(text)


def spans_by_brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    count = {}
    for text in data:
        for at in range(len(text) - length + 1):
            count[text[at:at + length]] = count.get(text[at:at + length], 0) + 1
    for text in data:
        marks = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if count[text[at:at + length]] > 1:
                marks[at:at + length] = b"\x01" * length
        yield bytes(c for c, m in zip(text, marks) if not m), len(re.findall(rb"\x01+", bytes(marks)))


@pytest.mark.parametrize("length", [100, 111, 400])
def test_repeated_strings_are_cut_to_the_byte(documents, odd_texts, length):
    rows = [(i, t) for i, t in odd_texts if len(t or "") < 5000]
    short = documents.where(F.coalesce(F.length("text"), F.lit(0)) < 5000)
    spans = suffix_dedup.repeated_spans(short, length)
    cut = short.join(spans, "doc_id", "left").select("doc_id", suffix_dedup.cut("text", "spans").alias("c")).collect()
    found = {r["doc_id"]: (bytes(r["c"]["kept"]), r["c"]["n_spans"]) for r in cut}
    assert found == {i: e for (i, _), e in zip(rows, spans_by_brute_force([t for _, t in rows], length))}


def test_large_buckets_are_never_sorted_whole(spark, monkeypatch):
    # Texts made up for the test: one passage, too short to be repeated itself, or just long enough, amid different words.
    passage = prose(50, 90)
    texts = [prose(100 + i) + passage[:390 + 10 * (i % 5)] + prose(300 + i) for i in range(60)]
    monkeypatch.setattr(suffix_dedup, "BLOCK", 10_000)
    too_large, sort_blocks = spark.sparkContext.accumulator(0), suffix_dedup._sort_blocks

    def watched(length):
        run = sort_blocks(length)

        def counted(batches):
            batches, sizes = list(batches), {}
            for batch in batches:
                for row in batch.to_pylist():
                    sizes[row["bucket"]] = sizes.get(row["bucket"], 0) + len(row["slice"])
            too_large.add(sum(size > 10_000 for size in sizes.values()))
            yield from run(iter(batches))

        return counted

    monkeypatch.setattr(suffix_dedup, "_sort_blocks", watched)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    spans = suffix_dedup.repeated_spans(rows, 400)
    cut = rows.join(spans, "doc_id", "left").select("doc_id", suffix_dedup.cut("text", "spans").alias("c")).collect()
    assert {r["doc_id"]: (bytes(r["c"]["kept"]), r["c"]["n_spans"]) for r in cut} == dict(enumerate(spans_by_brute_force(texts, 400)))
    assert too_large.value == 0


def test_cut_keeps_whole_characters(spark):
    rows = spark.createDataFrame([("aéb", [2, 4]), ("aéb", [1, 2]), ("aéb", None)], "text string, spans array<int>")
    kept = rows.select(suffix_dedup.cut("text", "spans", whole_characters=True)["kept"].cast("string").alias("k"))
    assert [r["k"] for r in kept.collect()] == ["aé", "aéb", "aéb"]


def fingerprint_by_brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(documents, odd_texts):
    prints = {i: fingerprint_by_brute_force(t) for i, t in odd_texts}
    component = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            component[i] = min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    found = simhash.near_duplicates(documents).collect()
    assert {r["doc_id"]: r["print"] % 2**64 for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == component


@pytest.mark.parametrize("bits", [1, 3, 4, 7])
def test_close_fingerprints_meet_in_a_grid_cell(spark, bits):
    random_bits = random.Random(bits)
    pairs = []
    for i in range(200):
        value = random_bits.getrandbits(64)
        other = value
        for b in random_bits.sample(range(64), bits):
            other ^= 1 << b
        pairs += [(v - (1 << 64) if v >> 63 else v, i) for v in (value, other)]
    cells = simhash.grid_cells(spark.createDataFrame(pairs, "print bigint, node bigint"), bits)
    met = cells.groupBy("node", "part", "cell").agg(F.count_distinct("print").alias("n")).where("n = 2")
    assert met.select("node").distinct().count() == 200


def test_unrelated_fingerprints_seldom_meet(spark):
    numbers = random.Random(5)
    prints = [(numbers.getrandbits(64) - (1 << 63), i) for i in range(20_000)]
    cells = simhash.grid_cells(spark.createDataFrame(prints, "print bigint, node bigint"), 4)
    assert cells.groupBy("part", "cell").count().where("count > 1").count() < 200


def test_documents_that_contain_test_items(spark):
    item, other = prose(20, 40), prose(21, 60)
    words = item.split()
    rows = [(1, prose(22, 5000) + " " + item.upper().replace(" ", ", ") + " " + prose(23, 50)), (2, " ".join(words[:35])), (3, " ".join(words[:20])),
            (4, None), (5, ""), (6, other + " " + item), (6, other + " " + item), (7, "alpha beta gamma")]
    items = [(1, item), (2, other), (3, None), (4, ""), (5, "Beta gamma!"), (6, item)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = decontamination.contained_items(documents, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (1, 6), (2, 1), (2, 6), (6, 1), (6, 2), (6, 6), (7, 5)}
    assert len(found) == 8
    assert all(r["containment"] <= 1 for r in found)


def test_language_of_held_out_texts(spark, no_documents):
    letters = {"aa": "the of and ing tion", "bb": "der sch ung ein keit", "cc": "oux elle que ent eau"}
    make = lambda lang, seed: " ".join(random.Random(seed).choices(letters[lang].split(), k=30))
    rows = [(i, make(lang, i), lang) for i, lang in enumerate(list(letters) * 40)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    tests = [(1000 + i, make(lang, 1000 + i), lang) for i, lang in enumerate(list(letters) * 10)] + [(1, None, "und"), (2, "", "und"), (3, "12 + 7!", "und")]
    found = spark.createDataFrame(tests, "doc_id bigint, text string, lang string").select("lang", language_id.language(model).alias("p")).collect()
    assert all(r["p"]["lang_pred"] == r["lang"] and 0 <= r["p"]["score"] <= 1 for r in found)
    assert all(r["p"]["accepted"] == (r["lang"] != "und") for r in found)
    foreign = spark.createDataFrame([("жщю ъыь эжщ",)], "text string").select(language_id.language(model)["accepted"].alias("a"))
    assert not foreign.first()["a"]
    untrained = language_id.fit_language_model(no_documents.withColumn("lang", F.lit("aa")))
    assert untrained.predict(b"text")[0] == "und"


def test_wrong_labels_do_not_let_foreign_text_pass(spark):
    # Words and labels made up for the test; every fiftieth label is wrong on purpose.
    letters = {"aa": "the of and ing tion", "bb": "der sch ung ein keit", "cc": "oux elle que ent eau"}
    names = list(letters)
    rows = [(i, " ".join(random.Random(i).choices(letters[names[i % 3]].split(), k=30)), names[(i + (i % 50 == 0)) % 3]) for i in range(600)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert model.least_score > 0.4
    assert not model.predict("жщю ъыь эжщ".encode())[2]
    assert sum(model.predict(text.encode())[2] for _, text, _ in rows) > 590


def test_toxic_texts_are_learned_from_positives_and_unlabelled_text(spark, no_documents):
    # Insults made up for the test: one stem with changing endings.
    make = lambda i, toxic: prose(i, 40) + (f" zorg{WORDS[i % 9]}" if toxic else "")
    rows = [(i, make(i, i % 8 == 0)) for i in range(800)]
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(600)] + [(9999, 1), (3, None)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string"), labels)
    tests = spark.createDataFrame([(make(i, i % 2 == 0), i % 2 == 0) for i in range(2000, 2100)] + [(None, False), ("", False)], "text string, toxic boolean")
    scores = tests.select("toxic", toxicity.toxicity(model).alias("s")).collect()
    assert min(r["s"] for r in scores if r["toxic"]) > 0.7 > max(r["s"] for r in scores if not r["toxic"])
    assert 0 <= toxicity.fit_toxicity(no_documents, labels).score({1}) < 0.01


def test_quality_is_learned_from_positives_and_unlabelled_text(spark):
    # Junk made up for the test: the same word again and again.
    make = lambda i, good: prose(i, 80) if good else " ".join([WORDS[i % 40].upper() + "!!"] * 80)
    rows = [(i, make(i, i % 5 > 0)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(400)], "doc_id bigint, quality int")
    model = quality.fit_quality(spark.createDataFrame(rows, "doc_id bigint, text string"), labels)
    tests = spark.createDataFrame([(make(i, i % 2 == 0), i % 2 == 0) for i in range(2000, 2060)] + [(None, None), ("", None)], "text string, good boolean")
    scores = tests.select("good", quality.quality(model).alias("s")).collect()
    assert min(r["s"] for r in scores if r["good"]) > 0.5
    assert max(r["s"] for r in scores if r["good"] is False) < 0.3
    assert all(0 <= r["s"] <= 1 for r in scores)


def test_sample_is_the_lowest_hashes_of_each_label(spark):
    rows = spark.range(6000).selectExpr("id AS doc_id", "CASE WHEN id % 100 = 0 THEN 'rare' WHEN id % 100 = 1 THEN NULL ELSE 'usual' END AS label")
    found = {(r["doc_id"], r["label"]) for r in sampling.sample_ids(rows, 50).collect()}
    hashed = rows.withColumn("h", F.xxhash64("doc_id")).collect()
    for label in ("rare", None, "usual"):
        lowest = sorted((r["h"], r["doc_id"]) for r in hashed if r["label"] == label)[:50]
        assert {i for i, of in found if of == label} == {i for _, i in lowest}


def test_empty_tables_give_empty_results(spark, no_documents, rank_file):
    items = spark.createDataFrame([(1, prose(1))], "item_id bigint, text string")
    assert simhash.near_duplicates(no_documents).count() == 0
    assert suffix_dedup.repeated_spans(no_documents).count() == 0
    assert decontamination.contained_items(no_documents, items).count() == 0
    assert decontamination.contained_items(items.withColumnRenamed("item_id", "doc_id"), items.where("item_id < 0")).count() == 0
    assert bpe.token_table(spark, no_documents, rank_file).count() == 0


def test_digest_of_packed_tokens_is_that_of_unsigned_integers(spark, documents, rank_file):
    row = bpe.token_table(spark, documents, rank_file).where("doc_id = 14").select("tokens", F.sha2("tokens", 256).alias("d")).first()
    assert row["d"] == hashlib.sha256(np.frombuffer(row["tokens"], "<u4").astype("<u4").tobytes()).hexdigest()
