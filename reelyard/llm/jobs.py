"""The text jobs wired to stored tables: f(spark, location) -> DataFrame.

Each reads whole tables below ``location`` and returns one row per document or
page. Operators keep the texts, ids and files; these jobs return digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.llm import byte_bpe, exact_search, mixing, neighbour_quality, page_text, quality_rules, sharding, simhash, syncmers
from reelyard.llm import token_alignment, toxicity, web_archives, whitening
from reelyard.llm.vectors import scaled, usable

WORD = r"[^\x20\x09-\x0D]+"
#: Scores from here on predict label 1.
THRESHOLD = 0.3


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{table}.parquet")


def key_remainder(key: str, parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % parts


def shard_documents(spark: SparkSession, location: str) -> DataFrame:
    """Documents in 40 shards of a hash tree, and where they go when one shard is added."""
    tree = sharding.HashTree.even(regions=5, racks=2, shards=4)
    docs = read(spark, location, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).cast("long").alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.assign_shards(docs, tree)
    grown = sharding.assign_shards(placed, tree.with_shard(), out="grown_shard")
    return sharding.with_slots(grown).select("doc_id", "size", "text_crc32", "law", "shard",
                                             F.col("slot").cast("long").alias("slot"), "grown_shard")


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page."""
    pages = page_text.extract_text(read(spark, location, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, location, "documents"), shingle_words=3, max_bits=3)


def fingerprint_edits(spark: SparkSession, location: str) -> DataFrame:
    """Syncmer fingerprints of every document before and after an edit of its second half."""
    return syncmers.edit_trial(read(spark, location, "documents"))


def mix_sources(spark: SparkSession, location: str) -> DataFrame:
    """How many words a mix of all sources at weights 5, 2, 1 takes from each document."""
    sizes = read(spark, location, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    return mixing.mix(sizes, weights=(5, 2, 1), most=3).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"),
        "source", "copies")


def token_digests(spark: SparkSession, location: str) -> DataFrame:
    """Token count and digests of the byte-level BPE ids, and of the text decoded from them."""
    return byte_bpe.round_trip(read(spark, location, "documents").select("doc_id", "text"), with_ids=False).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def rule_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Quality measures and the verdict of the certified rules for every document."""
    return quality_rules.judge(read(spark, location, "documents"), read(spark, location, "labels"))


def quality_predictions(spark: SparkSession, location: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    held_out = key_remainder("doc_id", 5) == 0
    docs = read(spark, location, "documents").select("doc_id", "text")
    scored = neighbour_quality.quality_scores(docs, read(spark, location, "labels").filter(~held_out))
    return _predictions(scored, held_out, "quality_score")


def toxicity_predictions(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out."""
    held_out = key_remainder("doc_id", 4) == 2
    docs = read(spark, location, "documents").select("doc_id", "text")
    scored = toxicity.toxicity_scores(docs, read(spark, location, "labels").filter(~held_out))
    return _predictions(scored, held_out, "toxicity")


def _predictions(scored: DataFrame, held_out: Column, score: str) -> DataFrame:
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(score).alias("score")
                         ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Every page as read back from normalised web archives."""
    records = web_archives.archive_pages(read(spark, location, "pages"))
    return records.select(F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("long").alias("refers_to"), "url")


def token_alignments(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of two vocabularies cover every document, and how usual their links are."""
    return token_alignment.link_statistics(read(spark, location, "documents")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def similar_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The five stored vectors most similar to every fiftieth one, by exact search."""
    vectors = read(spark, location, "embeddings").filter(usable("embedding")).select(
        "vec_id", scaled("embedding", 256).alias("vector"))
    found = exact_search.top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)
    return found.select("query_id", "rank", "vec_id", "score")


def whitened_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The 32 main whitened components of every stored vector, one row each."""
    vectors = read(spark, location, "embeddings").filter(usable("embedding")).select(
        "vec_id", F.transform(scaled("embedding", 64), lambda x: x + 1_000_000).alias("vector"))
    white = whitening.whiten(vectors, components=32)
    return white.select("vec_id", F.posexplode("whitened"), "n", "deviation", "explained", "identity_error").select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", F.expr("try_cast(deviation AS long)").alias("deviation"),
        F.col("col").alias("whitened"), F.col("explained")[F.col("pos")].alias("explained"), "identity_error")
