"""Jobs over a folder of tables, one for each operator of this package."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from signalwatch.llm import alignment, ann, bpe, decontamination, html_text, language_id, quality, simhash, suffix_dedup, token_files, toxicity, warc
from signalwatch.llm.sampling import in_fold
from signalwatch.sources.tables import read_table, work_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document toxic? Learned without the held-out third of the documents."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 3, 1)
    model = toxicity.fit_toxicity(documents.where(~held_out), read_table(spark, folder, "labels"))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document good text? Learned without the held-out fifth of the documents."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 5, 0)
    model = quality.fit_quality(documents.where(~held_out), read_table(spark, folder, "labels"))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.quality(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Which language is each document in? Learned without the held-out fifth of the documents."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 5, 0)
    model = language_id.fit_language_model(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), language_id.language(model).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's tokens and of the text decoded from them."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    tokens = bpe.token_table(spark, read_table(spark, folder, "documents"), ranks)
    return tokens.select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What does a reader see on each page?"""
    return read_table(spark, folder, "pages").select("page_id", html_text.visible_text("html").alias("text"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and list what the normalised archives hold."""
    streams, archives = work_path(spark, "warc-streams"), work_path(spark, "warc")
    warc.write_streams(warc.page_records(read_table(spark, folder, "pages")), streams)
    warc.normalise_archives(spark, streams, archives)
    return warc.read_archives(spark, archives, ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, by fingerprints at most 4 bits apart?"""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar embeddings of every fiftieth one, searched among all."""
    return ann.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without strings of 400 bytes that also start elsewhere?"""
    documents = read_table(spark, folder, "documents")
    spans = suffix_dedup.repeated_spans(documents, 400).withColumnRenamed("doc_id", "_of")
    rows = documents.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("_of"), "left")
    return rows.select("doc_id", suffix_dedup.cut("text", "spans").alias("c")).select(
        "doc_id", "c.n_bytes", "c.n_removed", "c.n_spans", F.sha2("c.kept", 256).alias("kept_sha256")
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold at least 80% of a benchmark item's five-word shingles?"""
    return decontamination.contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def stored_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's tokens to binary files, and list where each one lies in them."""
    path = work_path(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How do the tokens of two tokenizers match in every document, and how usual are their links?"""
    tokenizers = [os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in (TOKENIZER_FILE, PIECE_FILE)]
    rows = read_table(spark, folder, "documents").select("doc_id", alignment.align_tokens("text", *tokenizers).alias("t")).select("doc_id", "t.*")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    digests = rows.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links", "chunk")
    counted = alignment.link_counts(digests, alignment.link_type(*tokenizers))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
