"""From raw documents to token ids: quality, near duplicates, secrets, mix, encoding.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  All but
the last return the columns of ``docs``.  ``run`` writes every stage to the
shared checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiframe.llm import byte_bpe, mixing, near_duplicates, quality_classifier, queries, secret_scan
from lexiframe.llm.common import Workspace, documents, free_name
from lexiframe.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_classifier.fit(docs, read_table(spark, tables_dir, "labels"))
    return quality_classifier.score(docs, model).where(F.col("score") >= queries.GOOD).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs)
    own_id, own_hash = free_name(docs, "id"), free_name(docs, "hash")
    kept = groups.where("kept").select(F.col("doc_id").alias(own_id), F.col("text_hash").alias(own_hash)).distinct()
    same = docs["doc_id"].eqNullSafe(kept[own_id]) & (F.xxhash64(docs["text"]) == kept[own_hash])
    # Rows that repeat both id and text are one document.
    return docs.join(kept, same).dropDuplicates([own_id, own_hash]).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by a mask and bring the length column up to date."""
    masked = secret_scan.redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of words."""
    mixed = mixing.mix_sources(docs).where("mix.copies > 0")
    return mixed.withColumn(free_name(mixed, "copy"), F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, as little-endian unsigned 32-bit integers."""
    encoded = byte_bpe.encode_texts(docs, queries.vocabulary_ranks())
    return encoded.select("doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("secret scan", mask_secrets),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the encoded corpus."""
    work = Workspace(spark, "pipeline")
    docs = documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, tables_dir))
    return docs
