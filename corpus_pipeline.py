"""From raw documents to packed training sequences.

Every stage is a function of (spark, docs, folder): it works on the documents
that the stage before it kept, and ``folder`` holds the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.llm import mixing, packing, pii, quality, simhash
from presswatch.llm.queries import MOST_REPEATS, TOKENIZER
from presswatch.llm.tables import stored
from presswatch.llm.tokenizing import tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.quality_score(model) >= model.threshold)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    hidden = docs.withColumn("text", pii.redacted(pii.train_tagger(docs)))
    return hidden.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources so that sources weigh more evenly, and
    put all in the mixture's order; no document is lost."""
    tokens = stored(docs.select("doc_id", "source", mixing.rough_tokens("text").alias("tokens")), "source-tokens")
    plan = mixing.mixing_plan(tokens, ["doc_id"], most_repeats=MOST_REPEATS)
    mixed = mixing.mix(docs, plan, ["doc_id"], copy="_mix_copy", place="_mix_place")
    # The next stage reads the order from the stored rows.
    return mixed.orderBy("_mix_place").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024, numbered in the
    order of the mixture."""
    return packing.pack_in_order(docs, tokenizer_file(TOKENIZER))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order, each stored before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
