"""The operators applied to a folder of tables: each takes ``(spark, folder)``.

Every function reads whole tables, runs one operator with its default parameters and
returns one row per input row, texts reduced to digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.llm import (
    archive, bpe, decontamination, language_model, near_dedup, neighbours, simhash, token_shards, toxicity, whitening,
)
from wxspark.llm.line_dedup import LineIndex
from wxspark.session import scratch_path
from wxspark.sources.tables import read_table


#: The special token between documents.
END_OF_TEXT = "<|endoftext|>"


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate group and whether it is the one kept."""
    return near_dedup.near_duplicate_groups(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    found = decontamination.find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document before cleaning, lines dropped, and a digest of what stays."""
    docs = read_table(spark, folder, "documents")
    cleaned = LineIndex.empty(spark).add(docs).drop_repeated_lines(docs.select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def default_tokenizer() -> str:
    """The byte-level BPE file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    tokens = bpe.encode_and_decode(read_table(spark, folder, "documents"), default_tokenizer())
    return tokens.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def held_out() -> Column:
    """Documents whose labels are never learned from: one in four, by a hash of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The classifier of a folder's ``labels``, without those held out for measuring it."""
    labels = read_table(spark, folder, "labels").filter(~held_out())
    return toxicity.fit(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out."""
    scores = toxicity_model(spark, folder).score(read_table(spark, folder, "documents"))
    predicted = F.when(F.col("score") >= toxicity.THRESHOLD, 1).otherwise(0)
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the well-rated ones, and whether it passes."""
    good = read_table(spark, folder, "labels").filter("quality = 1")
    docs = read_table(spark, folder, "documents")
    return language_model.score(docs, good.filter(~held_out()), default_tokenizer(), good.filter(held_out()))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What an archive of all pages holds of each, looked up by URL; pages without one are stored under an empty URL."""
    pages = read_table(spark, folder, "pages")
    directory = archive.write_archive(pages, scratch_path(spark, "archive"))
    urls = pages.select(F.coalesce("url", F.lit("")).alias("url"))
    return archive.look_up(directory, urls).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document's token ids stands in the token shards."""
    ordinary, special = bpe.load_vocabulary(default_tokenizer())
    ids = scratch_path(spark, "token-ids")
    item_bytes = 2 if max(*ordinary.values(), *special.values()) < 2**16 else 4
    encoded = bpe.encode(read_table(spark, folder, "documents"), default_tokenizer(), item_bytes=item_bytes)
    encoded.write.option("parquet.compression.codec.zstd.level", 6).parquet(ids, compression="zstd")
    return token_shards.write_shards(spark.read.parquet(ids), scratch_path(spark, "shards"), special[END_OF_TEXT], item_bytes=item_bytes)


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near fingerprints."""
    return simhash.simhash_groups(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete vector on the leading whitened components of all distinct ones."""
    gridded = whitening.on_grid(read_table(spark, folder, "embeddings"))
    whitened = whitening.fit(gridded).apply(gridded)
    return whitened.withColumn("deviation", F.col("deviation").cast("bigint"))
