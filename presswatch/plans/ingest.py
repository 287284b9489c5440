"""Ingest jobs: landed articles, feed documents, search-API responses and
the archive backfill, each appended to the article store.

All paths share one append step (:func:`append_candidates`):

1. one winner per exact non-null URL among the candidates, lowest
   ``bucket_rank`` first, then arrival order (an aggregate over the narrow
   key columns with map-side partial aggregation, so a URL repeated a
   million times is combined before the shuffle);
2. winners whose URL is already stored are dropped: hashes of the stored URLs
   tell which files may hold one of the batch's URLs, and the URLs of these
   files are filtered with a semi-join that Spark can broadcast;
3. the survivors' keys are numbered ``max(id) + 1 ...`` in ``(bucket_rank,
   arrival)`` order without a single-partition window;
4. the text is joined to the numbered keys once, for the write of one load
   of the store; the row count is observed during the write.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from presswatch.config import RunParams, Watchlist
from presswatch.functions.dates import store_timestamp, utc_timestamp
from presswatch.functions.text import hits_label
from presswatch.operators.classify import classify, detect_entities, distinct_seq, label_for_store
from presswatch.operators.dedupe import new_winners, stored_url_set, url_winners
from presswatch.operators.numbering import number_rows
from presswatch.operators.store import ArticleStore
from presswatch.session import ensure_utc, new_run_dir
from presswatch.sources import api as api_src
from presswatch.sources import archive as archive_src
from presswatch.sources import feeds as feed_src
from presswatch.sources.tables import read_table, read_watchlist, table_path


@dataclass
class AppendResult:
    rows: DataFrame
    added: int


def with_store_dates(df: DataFrame, params: RunParams) -> DataFrame:
    """``published_at`` from ``published_raw`` by the store's date rule, or
    with the zone offset applied when ``params.apply_offset`` is set."""
    read = utc_timestamp if params.apply_offset else store_timestamp
    ts, fallback = read(F.col("published_raw"), params.as_of_col())
    return df.withColumn("published_at", ts).withColumn("used_fallback", fallback)


def numbered_articles(
    candidates: DataFrame,
    stored: DataFrame,
    row_key: Sequence[str],
    order: Sequence[str],
    first_id: int,
    null_key: Sequence[str] | None = None,
) -> DataFrame:
    """The candidates that ``stored`` lacks, one per URL, as store rows with
    ids from ``first_id`` on.  Only keys are sorted, numbered and checkpointed."""
    winners = new_winners(candidates, row_key, order, stored_url_set(stored), null_key).drop("url")
    ids = number_rows(winners, winners.columns, first_id)
    return candidates.join(ids.select(*row_key, "id"), list(row_key)).withColumn(
        "sentiment", F.lit(None).cast("string")
    )


def append_candidates(
    store: ArticleStore,
    candidates: DataFrame,
    row_key: Sequence[str],
    arrival: Sequence[str],
    load: str,
    null_key: Sequence[str] | None = None,
) -> AppendResult:
    """Append the winning candidates as load ``load`` of ``store``.

    ``candidates`` carry the store columns except ``id`` and ``sentiment``,
    plus ``bucket_rank`` and the ``arrival`` columns (a total order together
    with ``row_key``).  The store is read as it was before this load, so a
    rewritten load sees the same store.
    """
    order = ["bucket_rank", *arrival]
    # Candidates feed both the winner aggregate and the rows joined to it;
    # keep them so parsing and name detection run once.
    cand = candidates.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = store.urls_among(cand, exclude_load=load)
        first_id = store.max_id(exclude_load=load) + 1
        added = store.write_load(numbered_articles(cand, stored, row_key, order, first_id, null_key), load)
    finally:
        cand.unpersist()
    return AppendResult(store.read_load(load), added)


def append_batches(
    store: ArticleStore,
    candidates: DataFrame,
    row_key: Sequence[str],
    arrival: Sequence[str],
    load_format: str,
    batch_ids: Sequence[int],
    null_key: Sequence[str] | None = None,
) -> DataFrame:
    """Append several landing batches at once, with the result of appending
    them one after another in ``batch_id`` order: a URL goes to its earliest
    batch (even over a lower bucket rank later), and ids run in
    ``(batch_id, bucket_rank, arrival)`` order.  Each batch becomes its own
    load; the store is read without these loads, so a retry rewrites them
    whole.  ``load_format`` names a batch's load from its id, as a printf
    pattern that Python and Spark apply alike.  ``candidates`` are read twice:
    pass persisted ones.  Returns the appended rows with their ``load``."""
    loads = [load_format % b for b in batch_ids]
    order = ["batch_id", "bucket_rank", *arrival]
    stored = store.urls_among(candidates, exclude_load=loads)
    first_id = store.max_id(exclude_load=loads) + 1
    rows = numbered_articles(candidates, stored, ["batch_id", *row_key], order, first_id, null_key)
    store.write_loads(rows.withColumn("load", F.format_string(load_format, F.col("batch_id"))))
    return store.read_loads(loads)


# -- landed articles ---------------------------------------------------


def landed_candidates(raw: DataFrame, watchlist: Watchlist, params: RunParams) -> DataFrame:
    """Landed rows that name a tracked person, one per ``seq``, with their
    stored label and date.  Rows that name nobody are dropped before copies
    are looked for, so their text is never shuffled."""
    labelled = label_for_store(distinct_seq(classify(raw, watchlist)))
    return with_store_dates(labelled, params)


def append_articles(
    store: ArticleStore, raw: DataFrame, watchlist: Watchlist, params: RunParams, load: str
) -> AppendResult:
    """Append one landed batch; arrival order is ``seq``."""
    cand = landed_candidates(raw, watchlist, params)
    return append_candidates(store, cand, ["seq"], ["seq"], load)


def widen_watchlist(
    store: ArticleStore, raw: DataFrame, old: Watchlist, new: Watchlist, params: RunParams, load: str
) -> AppendResult:
    """Append the landed articles that only the ``new`` watchlist finds.
    Stored articles keep their labels.  How many articles each label gained is
    written to ``widened/load=<load>`` of the store."""
    dropped = detect_entities(raw, old).where(F.size("hits") == 0).drop("hits")
    result = append_articles(store, dropped, new, params, load)
    gained = result.rows.groupBy("politician").agg(F.count(F.lit(1)).alias("added"))
    gained.coalesce(1).write.mode("overwrite").parquet(f"{store.root}/widened/load={load}")
    return result


def ingest_rejections(store: ArticleStore, raw: DataFrame, watchlist: Watchlist, params: RunParams) -> DataFrame:
    """Why each landed row is not appended: ``no_person``, then
    ``duplicate_in_batch`` (another row wins its URL), then
    ``already_stored``."""
    # Names are looked for once; what follows needs no text.
    label = hits_label(F.col("hits"))
    rows = distinct_seq(detect_entities(raw, watchlist).select("seq", "url", watchlist.rank_of(label).alias("bucket_rank")))
    classified = rows.filter(F.col("bucket_rank").isNotNull())
    no_person = rows.filter(F.col("bucket_rank").isNull()).select("seq", "url", F.lit("no_person").alias("reason"))
    order = ["bucket_rank", "seq"]
    winners = url_winners(classified, ["seq"], order).filter(F.col("url").isNotNull())
    duplicates = (
        classified.filter(F.col("url").isNotNull())
        .join(winners.select("seq"), "seq", "left_anti")
        .select("seq", "url", F.lit("duplicate_in_batch").alias("reason"))
    )
    stored = winners.join(stored_url_set(store.articles()), "url", "left_semi").select(
        "seq", "url", F.lit("already_stored").alias("reason")
    )
    return no_person.unionByName(duplicates).unionByName(stored)


# -- feed documents ----------------------------------------------------


FEED_ARRIVAL = ["fetched_at", "feed_pos", "doc_id", "pos"]


def feed_candidates_parsed(
    parsed: DataFrame, catalog: DataFrame, watchlist: Watchlist, params: RunParams
) -> DataFrame:
    """Feed candidates from documents already parsed with the catalog flag."""
    entries = feed_src.entries_of(parsed.filter(F.col("_known")))
    articles = feed_src.normalize_feed(feed_src.dated_entries(feed_src.attribute_source(entries, catalog)))
    classified = classify(articles, watchlist).withColumn("politician", F.col("label"))
    return with_store_dates(classified, params)


def feed_ingest(
    store: ArticleStore, docs: DataFrame, catalog: DataFrame, watchlist: Watchlist, params: RunParams, load: str
) -> AppendResult:
    """Quarantine unusable documents, then append the articles of the rest.
    Each document is parsed once; the parsed documents feed both steps."""
    parsed = feed_src.parse_with_catalog(docs, catalog).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_quarantine(
            feed_src.rejections_of(parsed, docs.columns), f"{store.root}/quarantine/documents/load={load}"
        )
        cand = feed_candidates_parsed(parsed, catalog, watchlist, params)
        return append_candidates(store, cand, ["doc_id", "pos"], FEED_ARRIVAL, load)
    finally:
        parsed.unpersist()


def write_quarantine(rows: DataFrame, out_dir: str) -> int:
    """Write quarantined rows; returns how many there were (observed during
    the write)."""
    obs = Observation("quarantined")
    rows.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(out_dir)
    return int(obs.get["n"])


# -- search-API responses ----------------------------------------------


API_ARRIVAL = ["fetched_at", "entity_pos", "month_start", "response_id", "pos"]


def api_candidates(responses: DataFrame, watchlist: Watchlist, params: RunParams) -> DataFrame:
    """Search results naming a tracked person; ``politician`` is the person
    searched, the detected label only sets ``bucket_rank``."""
    normalized = api_src.normalize_api(api_src.api_articles(api_src.responses_with_rank(responses, watchlist)))
    return with_store_dates(classify(normalized, watchlist), params)


def quarantine_responses(responses: DataFrame, out_dir: str) -> int:
    """Write responses that gave no articles (failed status, no data array,
    unreadable body); returns how many there were."""
    obs = Observation("failed_responses")
    (
        api_src.parse_responses(responses)
        .filter(~F.col("usable"))
        .drop("data", "usable")
        .observe(obs, F.count(F.lit(1)).alias("n"))
        .write.mode("overwrite")
        .parquet(out_dir)
    )
    return int(obs.get["n"])


def api_ingest(
    store: ArticleStore, responses: DataFrame, watchlist: Watchlist, params: RunParams, load: str
) -> AppendResult:
    quarantine_responses(responses, f"{store.root}/quarantine/responses/load={load}")
    cand = api_candidates(responses, watchlist, params)
    return append_candidates(store, cand, ["response_id", "pos"], API_ARRIVAL, load)


# -- archive backfill --------------------------------------------------


def archive_candidates(archive: DataFrame, watchlist: Watchlist, params: RunParams) -> DataFrame:
    """Keyword-search hits with their archive rows, naming a tracked person;
    ``politician`` is the person searched."""
    hits = archive_src.keyword_search(archive, watchlist, params)
    rows = hits.join(archive.select("seq", "source", "title", "url", "published_at", "content"), "seq")
    return classify(rows, watchlist).withColumn("politician", F.col("entity"))


ARCHIVE_ARRIVAL = ["entity_pos", "month_start", "rank"]


def archive_ingest(
    store: ArticleStore, archive: DataFrame, watchlist: Watchlist, params: RunParams, load: str
) -> AppendResult:
    cand = archive_candidates(archive, watchlist, params)
    return append_candidates(store, cand, ARCHIVE_ARRIVAL, ARCHIVE_ARRIVAL, load, null_key=["seq"])


# -- both ingest paths in one run --------------------------------------


# Arrival order of the combined landing set: feed rows first (by fetch
# time, catalog position, document, entry), then API rows (by fetch time,
# searched person, month, response, position).  The key is unique per row.
UNION_ARRIVAL = ["_part", "fetched_at", "_k1", "_k2", "_k3", "pos"]

_UNION_COLUMNS = ["origin", "searched", "source", "title", "url", "published_raw", "content"]


def feed_landing(articles: DataFrame) -> DataFrame:
    return articles.select(
        F.lit(0).alias("_part"),
        "fetched_at",
        F.col("feed_pos").alias("_k1"),
        # A constant for feed rows keeps the key non-null, so it can be
        # joined on; it does not change the order inside the feed part.
        F.lit("1970-01-01").cast("date").alias("_k2"),
        F.col("doc_id").alias("_k3"),
        "pos",
        F.lit("feed").alias("origin"),
        F.lit(None).cast("string").alias("searched"),
        "source",
        "title",
        "url",
        "published_raw",
        "content",
    )


def api_landing(responses: DataFrame, watchlist: Watchlist) -> DataFrame:
    rows = api_src.normalize_api(api_src.api_articles(api_src.responses_with_rank(responses, watchlist)))
    return rows.select(
        F.lit(1).alias("_part"),
        "fetched_at",
        F.col("entity_pos").alias("_k1"),
        F.col("month_start").alias("_k2"),
        F.col("response_id").alias("_k3"),
        "pos",
        F.lit("api").alias("origin"),
        F.col("entity").alias("searched"),
        "source",
        "title",
        "url",
        "published_raw",
        "content",
    )


def union_articles(
    docs: DataFrame, catalog: DataFrame, responses: DataFrame, watchlist: Watchlist
) -> DataFrame:
    """Feed and search-API article rows in one landing set, all rows kept,
    numbered ``arrival`` 1.. with feed rows first."""
    landed = feed_landing(feed_src.feed_articles(docs, catalog)).unionByName(api_landing(responses, watchlist))
    numbered = number_rows(landed, UNION_ARRIVAL, 1, name="arrival")
    return numbered.select("arrival", *_UNION_COLUMNS)


def combined_ingest(
    store: ArticleStore,
    docs: DataFrame,
    catalog: DataFrame,
    responses: DataFrame,
    watchlist: Watchlist,
    params: RunParams,
    load: str,
) -> AppendResult:
    """Both ingest paths in one append, one stored row per URL across them.

    Documents are parsed once for the quarantine and the entries.  The
    landing set is ordered by its composite arrival key directly; numbering
    it first would add a pass without changing the order.
    """
    parsed = feed_src.parse_with_catalog(docs, catalog).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_quarantine(
            feed_src.rejections_of(parsed, docs.columns), f"{store.root}/quarantine/documents/load={load}"
        )
        quarantine_responses(responses, f"{store.root}/quarantine/responses/load={load}")
        entries = feed_src.entries_of(parsed.filter(F.col("_known")))
        feed = feed_src.normalize_feed(feed_src.dated_entries(feed_src.attribute_source(entries, catalog)))
        landed = feed_landing(feed).unionByName(api_landing(responses, watchlist))
        labelled = label_for_store(classify(landed, watchlist))
        cand = with_store_dates(labelled, params)
        return append_candidates(store, cand, UNION_ARRIVAL, UNION_ARRIVAL, load)
    finally:
        parsed.unpersist()


# -- jobs over a table folder ------------------------------------------


def _store(spark: SparkSession, tables_dir: str, job: str) -> ArticleStore:
    ensure_utc(spark)
    return ArticleStore(spark, new_run_dir(spark, job), base=table_path(tables_dir, "news"))


def run_append_articles(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    store = _store(spark, tables_dir, "append_articles")
    raw = read_table(spark, tables_dir, "raw_articles")
    return append_articles(store, raw, read_watchlist(spark, tables_dir), params, "landed").rows


def run_ingest_rejections(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    store = _store(spark, tables_dir, "ingest_rejections")
    raw = read_table(spark, tables_dir, "raw_articles")
    out = f"{store.root}/rejections"
    ingest_rejections(store, raw, read_watchlist(spark, tables_dir), params).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_feed_ingest(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    store = _store(spark, tables_dir, "feed_ingest")
    docs = read_table(spark, tables_dir, "feed_documents")
    catalog = read_table(spark, tables_dir, "feed_catalog")
    return feed_ingest(store, docs, catalog, read_watchlist(spark, tables_dir), params, "feeds").rows


def run_api_backfill_ingest(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    store = _store(spark, tables_dir, "api_backfill_ingest")
    responses = read_table(spark, tables_dir, "api_responses")
    return api_ingest(store, responses, read_watchlist(spark, tables_dir), params, "api").rows


def run_archive_backfill_ingest(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    store = _store(spark, tables_dir, "archive_backfill_ingest")
    archive = read_table(spark, tables_dir, "archive")
    return archive_ingest(store, archive, read_watchlist(spark, tables_dir), params, "archive").rows


def run_combined_ingest(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    store = _store(spark, tables_dir, "combined_ingest")
    return combined_ingest(
        store,
        read_table(spark, tables_dir, "feed_documents"),
        read_table(spark, tables_dir, "feed_catalog"),
        read_table(spark, tables_dir, "api_responses"),
        read_watchlist(spark, tables_dir),
        params,
        "combined",
    ).rows
