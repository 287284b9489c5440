"""The article store: append-only Parquet folders.

Stored files never change.  Each load (one ingest run or one landed batch)
is written to its own folder ``articles/load=<name>``; a load folder with a
``_SUCCESS`` marker is complete, which makes replays detectable and lets a
failed load be rewritten.  An optional read-only ``base`` table (an existing
``news`` table) is the store's starting content and counts as a load.

Articles arrive without a sentiment.  A labelling run writes every unlabelled
row of a load anew, with its label, to ``labelled/run=<run>/load=<name>``.
Once the run is complete, these rows take the place of the load's unlabelled
rows, so readers see the labels without a join.  Labels that a stream finds go
to ``scores/load=<name>`` first, as ``(id, compound, sentiment)``; reads join
them to unlabelled rows until the next labelling run has taken them in.

Articles lie in date order inside the files of a load, and compaction gives
each file its own range of dates, so that a report reads only the parts of
files that its window meets.

Files also hold a 64-bit hash of each URL.  An ingest looks for its URLs among
these hashes first and then reads the URLs of the files with a possible match.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswatch.schemas import NEWS, NEWS_COLUMNS

SCORES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("compound", T.DoubleType()),
        T.StructField("sentiment", T.StringType()),
    ]
)

RUN_LOG = T.StructType(
    [
        T.StructField("run", T.StringType()),
        T.StructField("started", T.TimestampType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def _partitions(spark: SparkSession, folder: str, key: str) -> list[str]:
    """The values of a folder's partition folders ``key=<value>``."""
    if not _fs_exists(spark, folder):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    names = (status.getPath().getName() for status in found if status.isDirectory())
    return sorted(name.removeprefix(f"{key}=") for name in names if name.startswith(f"{key}="))


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(p) and files.getFileStatus(p).isDirectory()


LOADED = T.StructType(NEWS.fields + [T.StructField("load", T.StringType())])
LABELLED = T.StructType(LOADED.fields + [T.StructField("compound", T.DoubleType())])
#: The name under which the starting content counts as a load.
BASE = "base"
#: Column of the stored files with the hash of the URL; files of a base table
#: that was not written here lack it.
URL_HASH = "url_hash"


def url_hash() -> Column:
    return F.xxhash64("url")


class ArticleStore:
    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    # -- layout ---------------------------------------------------------
    @property
    def articles_dir(self) -> str:
        return f"{self.root}/articles"

    @property
    def scores_dir(self) -> str:
        return f"{self.root}/scores"

    def labelled_dir(self, run: str) -> str:
        return f"{self.root}/labelled/run={run}"

    def load_dir(self, load: str) -> str:
        return f"{self.articles_dir}/load={load}"

    def score_dir(self, load: str) -> str:
        return f"{self.scores_dir}/load={load}"

    def has_load(self, load: str) -> bool:
        return _fs_exists(self.spark, f"{self.load_dir(load)}/_SUCCESS")

    # -- reads ----------------------------------------------------------
    def _appended(self, exclude_load: str | list[str] | None = None) -> DataFrame | None:
        if not _fs_exists(self.spark, self.articles_dir):
            return None
        df = self.spark.read.schema(LOADED).parquet(self.articles_dir)
        if exclude_load:
            excluded = [exclude_load] if isinstance(exclude_load, str) else list(exclude_load)
            df = df.filter(~F.col("load").isin(*excluded))
        return df.select(*NEWS_COLUMNS)

    def articles(self, exclude_load: str | list[str] | None = None) -> DataFrame:
        """Every stored article row, optionally without one load (the store
        as it was before that load)."""
        parts = []
        if self.base is not None:
            parts.append(self.spark.read.schema(NEWS).parquet(self.base))
        appended = self._appended(exclude_load)
        if appended is not None:
            parts.append(appended)
        if not parts:
            raise FileNotFoundError(f"no article store at {self.root}")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def files_with_urls(self, urls: DataFrame, exclude_load: str | list[str] | None = None) -> list[str]:
        """Stored files that may hold one of ``urls`` (column ``url``), by the
        hashes of their URLs; files without hashes always may.

        Only the names of files reach the driver, which lists them for every
        scan anyway.
        """
        hashes = urls.where("url IS NOT NULL").select(url_hash().alias(URL_HASH)).distinct()
        rows = self.spark.read.schema(T.StructType([T.StructField(URL_HASH, T.LongType()), T.StructField("load", T.StringType())]))
        parts = [] if self.base is None else [rows.parquet(self.base)]
        if _fs_exists(self.spark, self.articles_dir):
            excluded = [exclude_load] if isinstance(exclude_load, str) else list(exclude_load or [])
            parts.append(rows.parquet(self.articles_dir).where(~F.col("load").isin(excluded)))
        if not parts:
            return []
        stored = reduce(DataFrame.unionByName, [part.select(URL_HASH, F.col("_metadata.file_path").alias("file")) for part in parts])
        unknown = stored.where(F.col(URL_HASH).isNull())
        possible = stored.join(hashes, URL_HASH, "left_semi").unionByName(unknown)
        return sorted(unquote(row.file) for row in possible.select("file").distinct().collect())

    def urls_among(self, urls: DataFrame, exclude_load: str | list[str] | None = None) -> DataFrame:
        """Column ``url`` of the stored files that may hold one of ``urls``:
        every stored URL that occurs in ``urls``, and others."""
        files = self.files_with_urls(urls, exclude_load)
        if not files:
            return self.spark.createDataFrame([], "url string")
        return self.spark.read.schema(NEWS).parquet(*files).select("url")

    def appended(self) -> DataFrame:
        """Every row appended by loads (the starting content excluded)."""
        appended = self._appended()
        if appended is None:
            return self.spark.createDataFrame([], NEWS)
        return appended

    def scores(self, exclude_load: str | None = None) -> DataFrame | None:
        """Scores written so far, optionally without one load."""
        found = self._score_loads()
        if found is None:
            return None
        return (found.where(F.col("load") != exclude_load) if exclude_load else found).drop("load")

    def _score_loads(self) -> DataFrame | None:
        if not _fs_exists(self.spark, self.scores_dir):
            return None
        schema = T.StructType(SCORES.fields + [T.StructField("load", T.StringType())])
        return self.spark.read.schema(schema).parquet(self.scores_dir)

    def _labelled_runs(self) -> dict[str, list[str]]:
        """The loads that each complete labelling run went through."""
        runs = _partitions(self.spark, f"{self.root}/labelled", "run")
        done = [run for run in runs if self.has_labels(run)]
        return {run: _partitions(self.spark, self.labelled_dir(run), "load") for run in done}

    def labelled(self, *runs: str) -> DataFrame:
        """The rows written by some labelling runs, with ``load`` and ``compound``."""
        rows = self.spark.read.schema(LABELLED)
        parts = [rows.parquet(self.labelled_dir(run)) for run in runs if _partitions(self.spark, self.labelled_dir(run), "load")]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], LABELLED)

    def _versions(self) -> DataFrame:
        """Every stored row as it is now, with its ``load``."""
        parts = []
        if self.base is not None:
            parts.append(self.spark.read.schema(NEWS).parquet(self.base).withColumn("load", F.lit(BASE)))
        if _fs_exists(self.spark, self.articles_dir):
            parts.append(self.spark.read.schema(LOADED).parquet(self.articles_dir))
        if not parts:
            raise FileNotFoundError(f"no article store at {self.root}")
        rows = reduce(DataFrame.unionByName, parts)
        runs = {run: loads for run, loads in self._labelled_runs().items() if loads}
        if not runs:
            return rows
        replaced = sorted({load for loads in runs.values() for load in loads})
        kept = rows.where(F.col("sentiment").isNotNull() | ~F.col("load").isin(replaced))
        return kept.unionByName(self.labelled(*runs).drop("compound"))

    def pending_scores(self) -> DataFrame | None:
        """``(id, compound, sentiment)`` of scores that no labelling run has
        taken in yet; of several of one article the first load's counts."""
        taken = []
        if _fs_exists(self.spark, f"{self.root}/taken"):
            taken = [r.load for r in self.spark.read.schema("load string").parquet(f"{self.root}/taken").collect()]
        if not set(_partitions(self.spark, self.scores_dir, "load")) - set(taken):
            return None
        scores = self._score_loads().where(~F.col("load").isin(taken))
        first = F.min_by(F.struct("compound", "sentiment"), "load").alias("first")
        return scores.groupBy("id").agg(first).select("id", "first.*")

    def news(self) -> DataFrame:
        """The article table.  A label present in the articles is never
        replaced; pending scores are joined to the rows without one."""
        rows, scores = self._versions().select(*NEWS_COLUMNS), self.pending_scores()
        if scores is None:
            return rows
        waiting = rows.where("sentiment IS NULL").drop("sentiment").join(scores, "id", "left")
        return rows.where("sentiment IS NOT NULL").unionByName(waiting.select(*NEWS_COLUMNS))

    def scored_ids(self, exclude_load: str) -> DataFrame:
        """Ids with a label from a labelling run or with a score, those of one
        load of scores left out."""
        ids = self.labelled(*self._labelled_runs()).where("sentiment IS NOT NULL").select("id")
        scores = self.scores(exclude_load)
        return ids if scores is None else ids.unionByName(scores.select("id"))

    def has_labels(self, run: str) -> bool:
        """Whether a labelling run is complete."""
        return _fs_exists(self.spark, f"{self.labelled_dir(run)}/_SUCCESS")

    def unlabelled(self, without: Sequence[str] = ()) -> DataFrame:
        """Stored rows without a label, with their ``load``, except those of
        some loads; rows with a pending score are among them."""
        rows = self._versions().where("sentiment IS NULL")
        return rows.where(~F.col("load").isin(list(without))) if without else rows

    def max_id(self, exclude_load: str | list[str] | None = None) -> int:
        row = self.articles(exclude_load).agg(F.max("id").alias("m")).first()
        return int(row.m) if row.m is not None else 0

    def read_load(self, load: str) -> DataFrame:
        return self.spark.read.schema(NEWS).parquet(self.load_dir(load))

    # -- maintenance ----------------------------------------------------
    def compact(self, target_root: str) -> "ArticleStore":
        """Write the store's current content, labels folded in, as the base
        of a new store at ``target_root`` and return it.

        Reads of the new store need no per-load folders.
        The progress of landing batches is carried over, so streams resumed
        against the new store do not apply completed batches again.  This
        store is left as it is; switch readers over once the call returns.
        """
        target = target_root.rstrip("/")
        base = f"{target}/base"
        by_date = self.news().repartitionByRange("published_at", "id").sortWithinPartitions("published_at", "id")
        by_date.withColumn(URL_HASH, url_hash()).write.mode("overwrite").parquet(base)
        for name in ("progress", "landed"):
            if _fs_exists(self.spark, f"{self.root}/{name}"):
                self.spark.read.parquet(f"{self.root}/{name}").write.mode("overwrite").parquet(f"{target}/{name}")
        return ArticleStore(self.spark, target, base=base)

    # -- writes ---------------------------------------------------------
    def write_load(self, rows: DataFrame, load: str) -> int:
        """Write one load's rows (store columns); returns the row count,
        observed during the write.  Rewrites an incomplete earlier attempt
        of the same load."""
        obs = Observation(f"added_{load}".replace("-", "_"))
        (
            rows.select(*NEWS_COLUMNS)
            .hint("rebalance")  # few files, however many tasks found articles
            .sortWithinPartitions("published_at")
            .observe(obs, F.count(F.lit(1)).alias("rows"))
            .withColumn(URL_HASH, url_hash())
            .write.mode("overwrite")
            .parquet(self.load_dir(load))
        )
        return int(obs.get["rows"])

    def write_loads(self, rows: DataFrame) -> None:
        """Write rows carrying a ``load`` column, one folder per load; the
        loads present in ``rows`` are replaced whole, others are untouched."""
        (
            rows.select(*NEWS_COLUMNS, "load")
            .hint("rebalance", F.col("load"))
            .sortWithinPartitions("load", "published_at")
            .withColumn(URL_HASH, url_hash())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load")
            .parquet(self.articles_dir)
        )

    def read_loads(self, loads: list[str]) -> DataFrame:
        return self.spark.read.schema(LOADED).parquet(self.articles_dir).filter(F.col("load").isin(*loads))

    def log_run(self, run: str, started: datetime, rows: int) -> None:
        """Add one line to the log of runs on this store."""
        line = self.spark.createDataFrame([(run, started, rows)], RUN_LOG)
        line.write.mode("append").parquet(f"{self.root}/runs")

    def runs(self) -> DataFrame:
        return self.spark.read.schema(RUN_LOG).parquet(f"{self.root}/runs")

    def write_labels(self, labels: DataFrame, run: str, without: Sequence[str] = ()) -> int:
        """Write the unlabelled rows, except those of some loads, anew with
        their labels, given as ``(id, compound, sentiment)``, one per id;
        returns how many got one.

        Each article's text is moved once in its life here, so that no reader
        has to.  A run counts once it is complete, and takes in the pending
        scores: ``labels`` must hold them.
        """
        taken = _partitions(self.spark, self.scores_dir, "load")
        obs = Observation(f"labelled_{run}".replace("-", "_"))
        (
            self.unlabelled(without).drop("sentiment").join(labels.select("id", "compound", "sentiment"), "id", "left")
            .select(*LABELLED.names)
            .hint("rebalance", F.col("load"))
            .sortWithinPartitions("load", "published_at")
            .observe(obs, F.count("sentiment").alias("rows"))
            .write.mode("overwrite").partitionBy("load")
            .parquet(self.labelled_dir(run))
        )
        if taken:
            done = self.spark.createDataFrame([(load,) for load in taken], "load string")
            done.coalesce(1).write.mode("append").parquet(f"{self.root}/taken")
        return int(obs.get["rows"])

    def write_scores(self, scores: DataFrame, load: str) -> int:
        obs = Observation(f"scored_{load}".replace("-", "_"))
        (
            scores.select("id", "compound", "sentiment")
            .observe(obs, F.count(F.lit(1)).alias("rows"))
            .write.mode("overwrite")
            .parquet(self.score_dir(load))
        )
        return int(obs.get["rows"])
