"""The text operators as jobs over the stored tables: ``job(spark, folder) -> DataFrame``.

``folder`` holds the tables as ``<name>.parquet``.  Tokenizer files are read
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetry.llm import (
    bpe, context_tree, manifest, neighbours, packing, personal, quality, repeats, secrets, sharding, simhash, toxicity,
    vector_codes,
)
from budgetry.llm.texts import read_documents
from budgetry.sources.tables import materialize

#: Windows of the packing job, and the id that ends each document there.
WINDOW_TOKENS = 2048
DOCUMENT_END = 1
#: Words in a shingle and differing bits of the SimHash jobs.
SHINGLE_WORDS = 3
CLOSE_BITS = 2
SHARDS = 40


def word_tokenizer() -> str:
    """The word-level byte-pair tokenizer's file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(folds: int) -> Column:
    """The cross-validation fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one: query_id, rank, vec_id, score (cosine)."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's token ids and of the text decoded from them."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return bpe.encode_documents(docs, word_tokenizer(), decoded=True).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 contiguous shards of nearly equal bytes (16 bytes of overhead each)."""
    text = F.coalesce("text", F.lit(""))
    rows = read_documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_by_bytes(rows, F.col("size"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of each document, whether it fails the fixed minimum, and whether it is kept."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang")
    judged = quality.judge_quality(docs, read_table(spark, folder, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.size("rejected_by") == 0)).alias("kept"), "rejected_by")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of each text under a word model and a byte context tree, learned from nine tenths."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    scored = context_tree.score_texts(docs, fold(10) != 0)
    return scored.select("doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         F.col("word_score").alias("base_score"), F.col("byte_score").alias("score"), "bits_per_byte")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with passages that occurred before removed from their texts."""
    return repeats.remove_repeated_passages(read_documents(spark, folder).select("doc_id", "text"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of the single patterns, and the places of all as kind:start:end."""
    found = secrets.scan_secrets(read_documents(spark, folder).select("doc_id", "text")).drop("text")
    single = F.filter("secrets", lambda s: s["kind"] != "linked")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(places(single).cast("binary"), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest doc_id reachable over close fingerprints."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    groups = simhash.group_near_duplicates(docs, SHINGLE_WORDS, CLOSE_BITS)
    return groups.select("doc_id", simhash.hexadecimal(F.col("fingerprint")).alias("fingerprint"), "component_id")


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens: one row per piece of a document."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return packing.pack_documents(docs, word_tokenizer(), WINDOW_TOKENS, DOCUMENT_END).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, read_table(spark, folder, "labels"), fold(5) != 0)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts of the strict kinds, and the places of all spans as kind:start:end."""
    found = personal.find_personal_data(read_documents(spark, folder).select("doc_id", "text")).select("doc_id", "personal")
    strict = ("email", "ip", "card", "phone")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, strict),
        F.sha2(places(F.filter("personal", lambda s: s["kind"].isin(*strict))).cast("binary"), 256).alias("base_sha256"),
        places(F.col("personal")).alias("spans"))


def row_witnesses(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's digest in the corpus manifest, and whether it still verifies after some texts were changed.

    As a trial of the manifest, the text of every fifth document is
    lower-cased; its witness then leads to another root, unless the text
    had no capital letters.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    digest = lambda text: manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    leaves = read_documents(spark, folder).select(
        "doc_id", "source", digest(F.col("text")).alias("leaf"), F.when(fold(5) == 0, digest(lower)).alias("changed"))
    found = manifest.dataset_manifest(leaves, "source", "doc_id")
    return found.select(
        "doc_id", "leaf", "subroot", "root", manifest.witness_digest(F.col("witness")).alias("proof_sha256"),
        manifest.folded_root(F.coalesce("changed", "leaf"), F.col("witness")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def vector_codes_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's code (four entries of 256), its squared error, and the error summed over its label."""
    coded, books = vector_codes.compress_vectors(read_table(spark, folder, "embeddings"))
    coded = materialize(coded.select("vec_id", "codes", "code_error", F.struct("label").alias("label")))
    by_label = coded.groupBy("label").agg(F.sum("code_error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(by_label, "label").select(
        "vec_id", code.alias("code"), F.col("code_error").alias("error"), "label_error",
        F.lit(books.digest).alias("codebooks_sha256"))
