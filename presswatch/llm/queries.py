"""One job per operator over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.llm import knn, mixing, packing, pii, quality, rules, sharding, simhash, sketches, warc
from presswatch.llm.tables import stored
from presswatch.llm.token_counts import with_token_counts
from presswatch.llm.tokenizing import tokenizer_file
from presswatch.operators.numbering import number_rows

TOKENIZER = "byte_bpe_50k.json"
HELD_OUT = "crc32(cast(doc_id AS string)) % 5 = 0"
#: How often the mixture may read a source for one reading of the largest.
MOST_REPEATS = 1.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and the training sequences they go to."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file(TOKENIZER))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from labels outside the
    held-out fifth of the documents."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(f"NOT ({HELD_OUT})")
    model = quality.train_quality(docs, labels)
    return docs.select(
        "doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), quality.quality_score(model).alias("score")
    ).withColumn("predicted", (F.col("score") >= model.threshold).cast("int"))


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", pii.personal_data(pii.train_tagger(docs)).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[number(kind) for kind in pii.KINDS],
        F.sha2(listed(F.col("found.base")), 256).alias("base_sha256"),
        listed(F.col("found.spans")).alias("spans"),
    )


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document and whether they exceed 512."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return with_token_counts(docs, tokenizer_file(TOKENIZER), limit=512).drop("text")


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as often and in the order that the source mixture reads them."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", mixing.rough_tokens("text").alias("tokens"))
    docs = stored(docs, "source-tokens")
    plan = mixing.mixing_plan(docs, ["doc_id"], most_repeats=MOST_REPEATS)
    return mixing.mix(docs, plan, ["doc_id"])


def run_web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list what the archives hold."""
    return warc.read_archives(warc.write_archives(_table(spark, folder, "pages")))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints and groups of near-duplicate documents."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    printed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return found.select("doc_id", printed, "component_id")


def run_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches for every fiftieth vector among all vectors."""
    rows = _table(spark, folder, "embeddings").select("vec_id", knn.scaled_integers(F.col("embedding")).alias("vector"))
    return knn.top_products(rows, F.col("vec_id") % 50 == 0, k=5)


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards that each hold the corpus's mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    identity = ["doc_id", "text_crc32", "size"]
    placed = sharding.stratified_shards(stored(rows, "document-sizes"), identity, shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def run_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Sketches of every document and of an edited version of it, in which the
    start of the next document replaces the last third, and how much the
    document resembles the edited version and the next document.

    The next document is the one with the next smaller id; after the last
    comes the first.  Rows equal in id and text are one document here.
    """
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        F.struct("doc_id", F.xxhash64(text).alias("hash")).alias("key"), text.alias("text")
    )
    lengths = docs.groupBy("key").agg(F.max(F.char_length("text")).alias("n_chars"))
    lengths = lengths.select("key", "key.doc_id", "key.hash", "n_chars")
    placed = stored(number_rows(lengths, ["doc_id", "hash"], 0, "place"), "document-order")
    total = placed.count()
    before = placed.select(
        F.pmod(F.col("place") - 1, F.lit(max(total, 1))).alias("place"),
        F.col("key").alias("user"),
        F.floor(F.col("n_chars") / 3).cast("int").alias("wanted"),
    )
    starts = (
        docs.join(placed.join(before, "place").select("key", "user", "wanted"), "key")
        .select(F.col("user").alias("key"), F.substring("text", F.lit(1), F.col("wanted")).alias("start"),
                sketches.sketch(F.col("text")).alias("next"))
        .groupBy("key").agg(F.first("start").alias("start"), F.first("next").alias("next"))
    )
    n_chars = F.char_length("text")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - F.floor(n_chars / 3).cast("int")), "start")
    found = docs.join(starts, "key").select(
        "key.doc_id",
        n_chars.cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        sketches.sketch(F.col("text")).alias("own"),
        sketches.sketch(edited).alias("edited"),
        "next",
    )
    return found.select(
        "doc_id", "n_chars", "edited_sha256",
        sketches.printed(F.col("own")).alias("fingerprint"),
        sketches.printed(F.col("edited")).alias("edited_fingerprint"),
        sketches.resemblance(F.col("own"), F.col("edited")).alias("near_edited"),
        sketches.resemblance(F.col("own"), F.col("next")).alias("near_next"),
    )


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every text and whether it is kept: short and repetitive
    texts are not, nor are those that fail one of the quality rules."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    failed = rules.failed_rule(rules.RULES, rules.measure_rules(docs, rules.RULES))
    return (
        rules.text_statistics(docs)
        .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
        # A text that the base rejects needs no further rule.
        .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(failed.isNull()))
        .drop("text")
    )
