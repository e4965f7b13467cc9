"""From raw documents to a tokenised training mix.

Five stages, each a function of (spark, docs, sf_dir) whose result is stored
and read again as the next stage's documents: toxic texts go, then texts of low
quality, then all but one of each group of near-duplicates; the rest is mixed
to the sources' target weights and encoded as token ids. ``sf_dir`` holds the
``labels`` table that the two classifiers learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.llm import byte_bpe, mixing, neighbour_quality, simhash, toxicity
from reelyard.llm.jobs import THRESHOLD, WORD, read
from reelyard.session import new_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scored = toxicity.toxicity_scores(docs, read(spark, sf_dir, "labels"))
    return scored.filter(F.col("toxicity") < THRESHOLD).select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality vote does not reject."""
    scored = neighbour_quality.quality_scores(docs, read(spark, sf_dir, "labels"))
    return scored.filter(F.col("quality_score") >= THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, then row hash."""
    row = F.xxhash64(*docs.columns)
    rows = docs.select("text", F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", row.alias("row")).alias("_key"))
    firsts = (simhash.near_duplicates(rows, key="_key", shingle_words=3, max_bits=3)
              .select(F.col("component_id.row").alias("_row")).distinct())
    # Rows that repeat in every column are one document.
    return docs.withColumn("_row", row).join(firsts, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: sources at weights 5, 2, 1, repeating, at most 3 copies."""
    rows = docs.withColumn("_hash", F.xxhash64(*docs.columns))
    # Rows that repeat in every column are mixed as one item of their total length.
    items = (rows.select("_hash", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("words"))
             .groupBy("_hash", "source").agg(F.sum("words").alias("size")))
    copies = mixing.mix(items, key="_hash", weights=(5, 2, 1), most=3).filter("copies > 0").select("_hash", "copies")
    return (rows.join(copies, "_hash").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*docs.columns))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its token ids, their number, and whether they decode to the text."""
    coded = byte_bpe.round_trip(docs)
    return coded.select("doc_id", "source", "n_tokens", "token_ids",
                        (F.col("decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")), 256)).alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("simhash near-dedup", drop_near_duplicates),
    ("mixing sources", mix_to_weights),
    ("byte-level bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``, storing each result in the shared checkpoint folder."""
    docs = read(spark, sf_dir, "documents")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
