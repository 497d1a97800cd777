"""Queries that run each corpus operator with production settings on a full table from the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad, sha2

from starshelf.llm import subwords
from starshelf.llm.batches import to_utf8_bytes
from starshelf.llm.embeddings import cluster_embeddings
from starshelf.llm.language import LanguageModel
from starshelf.llm.packing.job import pack
from starshelf.llm.packing.pieces import tokenize_into_pieces
from starshelf.llm.pages.job import extract_text
from starshelf.llm.sharding import assign_shards, link_exact_duplicates
from starshelf.llm.simhash import cluster_by_simhash
from starshelf.llm.suffix_dedup.job import remove_duplicate_substrings
from starshelf.llm.tables import (
    PACKING_TOKENIZER,
    SENTENCEPIECE_MODEL,
    load,
    resolve_tokenizer_path,
)

N_SHARDS = 24
# Storage overhead per document, in addition to its text.
RECORD_BYTES = 8


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte substrings and return each document's removal counts and remaining-content hash."""
    return remove_duplicate_substrings(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and its component's smallest id (Hamming distance <= 2)."""
    return cluster_by_simhash(load(spark, data_dir, "documents")).select(
        col("id").alias("doc_id"),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    encoded = subwords.encode(
        load(spark, data_dir, "documents"), model_path, verify=True
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", "round_trip"
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating duplicates where they fit.

    ``law`` names the balancing metric. ``grown_shard`` is null because only key-based sharding can predict the
    assignment after a shard is added.
    """
    docs = load(spark, data_dir, "documents")
    size = length(to_utf8_bytes("text")).cast("bigint") + RECORD_BYTES
    records = docs.select(
        "doc_id", size.alias("size"), crc32(to_utf8_bytes("text")).alias("text_crc32")
    )
    sharded = assign_shards(records, link_exact_duplicates(docs), n_shards)
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        *records.columns, balance_metric, "shard", "slot", grown_shard
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(
        load(spark, data_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    ).withColumnRenamed("id", "doc_id")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at cosine similarity >= 0.9, its cluster, and whether it is kept."""
    clusters = cluster_embeddings(
        load(spark, data_dir, "embeddings")
    ).withColumnRenamed("id", "vec_id")
    return clusters.withColumn("kept", col("vec_id") == col("component_id"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and format the visible text of each web page."""
    return extract_text(load(spark, data_dir, "pages")).select("page_id", "url", "text")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and margin, using a model trained without the ``held_out`` third."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = load(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = LanguageModel.fit(docs.filter(~col("held_out")))
    return model.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )
