"""Named corpus jobs of the form ``job(spark, base_dir) -> DataFrame``.

``base_dir`` holds the Parquet tables ``documents``, ``benchmark`` and
``embeddings``.  Tokenizer files come from the folder in TOKENIZER_DIR unless
a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import (byte_bpe, decontamination, exact_topk, interpolated_lm, language_id, lexical_search, pii,
                          simhash, token_counts, substring_dedup, suffix_dedup, token_files)
from txnrisk.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_round_trip(spark: SparkSession, base_dir: str,
                          tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids to seekable files and digest what they read back as."""
    files = token_files.write_token_files(
        read_table(spark, base_dir, "documents"), tokenizer or tokenizer_path("byte_bpe_50k.json"),
        token_files.new_folder(spark))
    back = token_files.read_token_files(files)
    return back.select("doc_id", "start", F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, base_dir: str, ranks: str | None = None) -> DataFrame:
    """Encode every document, decode its ids, and digest both."""
    ranks = ranks or tokenizer_path("byte_bpe_50k.tiktoken")
    tokens = byte_bpe.encode(read_table(spark, base_dir, "documents"), ranks)
    back = byte_bpe.decode(tokens, ranks)
    return back.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text_bytes", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, base_dir: str,
                          tokenizer: str | None = None) -> DataFrame:
    """Token count of every document and whether it exceeds a context of 1,024 tokens."""
    return token_counts.token_counts(read_table(spark, base_dir, "documents"),
                                     tokenizer or tokenizer_path("byte_bpe_50k.json"), budget=1024)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of plain spans, and all spans."""
    found = pii.personal_data(read_table(spark, base_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("plain_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in pii.KINDS),
                        F.sha2(written("plain_spans"), 256).alias("base_sha256"),
                        written("spans").alias("spans"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    return exact_topk.top_k(read_table(spark, base_dir, "embeddings"), every=50, k=5)


def in_held_out_fold(doc_id: Column) -> Column:
    """A fixed quarter of the documents that the language model never learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_languages(documents: DataFrame) -> language_id.Model:
    """Language model of the labelled documents outside the held-out fold."""
    return language_id.fit(documents.filter(~in_held_out_fold(F.col("doc_id"))))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out from learning."""
    documents = read_table(spark, base_dir, "documents")
    found = language_id.identify(documents, fit_languages(documents))
    return found.select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"),
                        "lang_pred", "score", "spans")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=3, max_bits=3)


def benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return decontamination.items_from_texts(read_table(spark, base_dir, "benchmark"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.find_leaks(read_table(spark, base_dir, "documents"),
                                      benchmark_items(spark, base_dir))


def repeated_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words left of every document without windows of 20 words that occurred earlier."""
    found = substring_dedup.remove_repeats(read_table(spark, base_dir, "documents"), window_words=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes left of every document without strings of 100 bytes that occurred earlier."""
    found = suffix_dedup.remove_repeats(read_table(spark, base_dir, "documents"), length=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return lexical_search.rank_documents(read_table(spark, base_dir, "documents"),
                                         read_table(spark, base_dir, "benchmark"), k=10)


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of every document under a trigram model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = interpolated_lm.score_texts(read_table(spark, base_dir, "documents"), ~held_out, order=3)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
