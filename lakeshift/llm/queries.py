"""Each document operator applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.session import new_work_dir
from lakeshift.sources.tables import table_path

from . import (archive, exact_duplicates, line_templates, mixing, near_duplicates, packing, personal_data, quality,
               row_manifest, token_alignment, token_counts, url_rules, window_packing)
from .common import store

#: Hosts and paths to keep or to leave out of a crawl.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "pages"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _first(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with the named columns in front."""
    return df.select(*names, *[c for c in df.columns if c not in names])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Base counts and histogram distances of each document, and whether it is good enough to keep."""
    return _first(quality.score_quality(_documents(spark, root)), "doc_id", "n_words", "word_chars", "n_symbols",
                  "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records, read these back, and say where each payload is stored."""
    path = new_work_dir(spark, "archive")
    archive.write_archive(_pages(spark, root), path)
    records = store(archive.read_archive(spark, path, with_payload=False).drop("payload", "header"), "records")
    return archive.resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def recurring_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that recur in other documents."""
    return line_templates.remove_recurring_lines(_documents(spark, root))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data or credentials."""
    return personal_data.find_personal_data(_documents(spark, root))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_pages(spark, root), rules)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often each document goes into a mixture with target weights for the sources."""
    plan = mixing.mixing_plan(_documents(spark, root)).drop("text_hash")
    return _first(plan, "doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it stands for the group."""
    return near_duplicates.near_duplicate_groups(_documents(spark, root))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 tokens."""
    return packing.pack_documents(_documents(spark, root), tokenizer_file("word_bpe_49k.json"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of equal texts, and which of them is kept."""
    return exact_duplicates.exact_duplicate_groups(_documents(spark, root))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1024 tokens."""
    return token_counts.count_tokens(_documents(spark, root), tokenizer_file("byte_bpe_50k.json"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how common its links are."""
    aligned = token_alignment.align_tokens(_documents(spark, root), tokenizer_file("byte_bpe_50k.json"),
                                           tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    stored = store(aligned.select("*", digest).drop("groups"), "aligned")
    return token_alignment.count_links(stored).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best",
                                                      "count_sum", "groups_sha256")


def packed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in training windows of 2048 tokens, next to none of them padding."""
    pieces = window_packing.pack_windows(_documents(spark, root), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def proven_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's proof that it belongs to the table, tried on copies of which a third lost their capitals."""
    docs = _documents(spark, root)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", upper, upper.lower()))
    meta = ["doc_id", "source", "lang", "n_chars"]
    rows = docs.select("lang", "doc_id", row_manifest.row_digest(*meta, "text").alias("digest"),
                       row_manifest.row_digest(*meta, F.coalesce(changed, "text")).alias("claimed"))
    return row_manifest.prove_rows(rows, "lang", "doc_id").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
