"""Corpus operators applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeboard.llm.decontamination import find_leaks
from edgeboard.llm.language import fit_language_model, identify_language, in_fold
from edgeboard.llm.lines import fuzzy_lines
from edgeboard.llm.near_duplicates import near_duplicates
from edgeboard.llm.packing import pack_pieces
from edgeboard.llm.passages import without_repeats
from edgeboard.llm.secrets import find_secrets
from edgeboard.llm.shards import balanced_shards
from edgeboard.llm.tokens import token_pieces
from edgeboard.llm.url_rules import UrlRule, judge_urls
from edgeboard.llm.vector_links import link_vectors
from edgeboard.llm.vector_search import nearest_vectors
from edgeboard.llm.whitening import whiten_vectors

#: Hosts (with all their subdomains) and paths that are let in or kept out.
SITE_RULES = (
    UrlRule("||com/", "allow"),
    UrlRule("||example.com/en/", "block"),
    UrlRule("||www.example.com/en/", "allow"),
    UrlRule("||net/es/", "block"),
    UrlRule("||net/fr/", "block"),
)
SEQUENCE_TOKENS = 1024
END_ID = 2
#: Ids that the vocabulary gives to tokens spelled out in a text.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
SHARDS = 40


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def byte_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 contiguous shards of nearly equal bytes (text plus 16 each)."""
    docs = _documents(spark, tables_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return balanced_shards(docs, "size", ["doc_id"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def judged_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL, by site rules and then by screening patterns."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict", "screen")


def _of_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"].isin(*kinds))


def _places(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the credentials found in its text and a digest of their places."""
    found = find_secrets(_documents(spark, tables_dir).select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.size(_of_kind("assign")).cast("long").alias("n_assign"),
        F.size(_of_kind("access")).cast("long").alias("n_access"),
        F.size(_of_kind("hex")).cast("long").alias("n_hex"),
        F.sha2(_places(_of_kind("assign", "access", "hex")).cast("binary"), 256).alias("base_sha256"),
        _places(F.col("secrets")).alias("spans"),
        F.array_max(F.transform("secrets", lambda s: s["log10_guesses"])).alias("max_log10_guesses"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out quarter."""
    docs = _documents(spark, tables_dir)
    held_out = in_fold(F.col("doc_id"), 2, 4)
    model = fit_language_model(docs.where(F.col("doc_id").isNotNull() & ~held_out))
    return identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` as token pieces packed into sequences of at most 1024 tokens."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(docs, ranks, END_ID, SEQUENCE_TOKENS, special=SPECIAL_TOKENS)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(_documents(spark, tables_dir))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding, how many others of its label are near copies, and the one kept for them."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    return link_vectors(rows, "embedding", "vec_id", "label", min_cosine=0.98).drop("embedding", "label")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth one, against all others."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(rows.where(F.col("vec_id") % 20 == 0), rows, "embedding", "vec_id", 20)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four axes of largest variance, one row per axis."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    white = whiten_vectors(rows, "embedding", components=4)
    axes = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "axis")
    return white.select("vec_id", "n", "deviation", "identity_error", axes).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "axis.whitened", "axis.explained", "identity_error"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on four-word shingles."""
    return near_duplicates(_documents(spark, tables_dir), words=4)


def fuzzy_line_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every document with the first line of its group of near copies."""
    return fuzzy_lines(_documents(spark, tables_dir)).withColumnRenamed("id", "doc_id").drop("text_hash")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it repeats 50 bytes of an earlier one, and a digest of the rest."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return without_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, verbatim or with other values, with that item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return find_leaks(_documents(spark, tables_dir), benchmark).drop("text_hash")
