"""Streaming sentiment: label stored articles as they arrive.

The stream reads the store's article files; each micro-batch scores the
rows that have no label and writes the labels as one score load named after
the micro-batch, overwriting on a retry; the next labelling run takes them over.  The file source checkpoint makes
every stored file count once across restarts, so each article is scored
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswatch.config import RunParams
from presswatch.operators.sentiment import SentimentRules
from presswatch.operators.store import ArticleStore, _fs_exists
from presswatch.plans.sentiment import label_articles, sentiment_backfill
from presswatch.schemas import NEWS

#: What articles count under until their sentiment arrives.
UNSCORED = "unscored"


class ScoreApplier:
    def __init__(self, store: ArticleStore, lexicon: DataFrame, rules: SentimentRules, params: RunParams):
        self.store = store
        self.lexicon = lexicon
        self.rules = rules
        self.params = params

    def __call__(self, df: DataFrame, epoch_id: int) -> None:
        load = f"epoch-{epoch_id:010d}"
        backlog = df.filter(F.col("sentiment").isNull()).select("id", "title", "content")
        backlog = backlog.join(self.store.scored_ids(exclude_load=load), "id", "left_anti")
        # The load may replace itself, so it is worked out before it is written.
        self.store.write_scores(label_articles(backlog, self.lexicon, self.rules, self.params).checkpoint(), load)


def store_article_stream(store: ArticleStore) -> DataFrame:
    """The store's appended loads as a file stream: each new load folder is
    read once, when it appears."""
    schema = T.StructType(NEWS.fields + [T.StructField("load", T.StringType())])
    return store.spark.readStream.schema(schema).parquet(store.articles_dir)


def label_as_stored(
    store: ArticleStore, lexicon: DataFrame, rules: SentimentRules, checkpoint: str, params: RunParams = RunParams()
) -> None:
    """Label the articles appended since the last run (a scheduled run that
    stops once caught up)."""
    query = (
        store_article_stream(store)
        .writeStream.foreachBatch(ScoreApplier(store, lexicon, rules, params))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class LiveSentimentCounts:
    """Daily counts per person and sentiment, current after every batch.

    Articles count as ``unscored`` when they are appended.  Labels come one
    batch later: each call labels all articles but those of the newest batch,
    and their labelled rows give signed changes, one article less under
    ``unscored`` and one more under its label.  What a call changes is stored
    under the name of its loads and replaced whole on a retry, so restarts and
    replays change no count.  Articles dated after ``as_of`` are kept apart by
    their time and join the counts of the first run whose ``as_of`` has passed.
    """

    def __init__(self, store: ArticleStore, lexicon: DataFrame, rules: SentimentRules, params: RunParams):
        self.store = store
        self.lexicon = lexicon
        self.rules = rules
        self.params = params
        self.folder = f"{store.root}/live_sentiments"

    def _write(self, changes: DataFrame, name: str) -> None:
        """Write changes, rows with a sentiment and an amount ``n``, summed."""
        time = F.col("published_at")
        later = F.when(time > self.params.as_of_col(), time).alias("counts_from")
        summed = (
            changes.where(time >= self.params.start_col())
            .groupBy(F.to_date(time).alias("day"), "politician", "sentiment", later)
            .agg(F.sum("n").alias("n"))
        )
        summed.write.mode("overwrite").parquet(f"{self.folder}/change={name}")

    def start(self, base: DataFrame) -> None:
        """Count the store's starting content, once per store."""
        if not _fs_exists(self.store.spark, f"{self.folder}/change=start/_SUCCESS"):
            self._write(base.withColumn("sentiment", F.coalesce("sentiment", F.lit(UNSCORED))).withColumn("n", F.lit(1)), "start")

    def __call__(self, appended: DataFrame, loads: list[str]) -> None:
        run = f"live-{loads[-1]}"
        sentiment_backfill(self.store, self.lexicon, self.rules, run, self.params, without=loads[-1:])
        keys = ["published_at", "politician"]
        labelled = self.store.labelled(run).where("sentiment IS NOT NULL").select(*keys, "sentiment")
        arrived = labelled.withColumn("n", F.lit(1))
        left = labelled.withColumn("sentiment", F.lit(UNSCORED)).withColumn("n", F.lit(-1))
        new = appended.select(*keys, F.lit(UNSCORED).alias("sentiment"), F.lit(1).alias("n"))
        self._write(new.unionByName(left).unionByName(arrived), run)

    def counts(self) -> DataFrame:
        """``(day, politician, sentiment, n)`` up to this run's ``as_of``."""
        due = F.col("counts_from").isNull() | (F.col("counts_from") <= self.params.as_of_col())
        changes = self.store.spark.read.parquet(self.folder).where(due)
        return changes.groupBy("day", "politician", "sentiment").agg(F.sum("n").alias("n")).where("n <> 0")
