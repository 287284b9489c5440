"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

NEWS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
        T.StructField("politician", T.StringType()),
        T.StructField("sentiment", T.StringType()),
    ]
)
NEWS_COLUMNS = [f.name for f in NEWS.fields]

WATCHLIST = T.StructType(
    [
        T.StructField("entity_pos", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("pattern", T.StringType()),
    ]
)

FEED_CATALOG = T.StructType(
    [
        T.StructField("feed_pos", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("feed_url", T.StringType()),
    ]
)

LEXICON = T.StructType(
    [T.StructField("token", T.StringType()), T.StructField("valence", T.DecimalType(4, 2))]
)

SENTIMENT_RULES = T.StructType(
    [
        T.StructField("phrase", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("weight", T.DecimalType(4, 3)),
    ]
)

FEED_DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("feed_url", T.StringType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

API_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("month_start", T.DateType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

RAW_ARTICLES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("origin", T.StringType()),
        T.StructField("searched", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("published_raw", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

ARCHIVE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)

TABLES = {
    "news": NEWS,
    "watchlist": WATCHLIST,
    "feed_catalog": FEED_CATALOG,
    "lexicon": LEXICON,
    "sentiment_rules": SENTIMENT_RULES,
    "feed_documents": FEED_DOCUMENTS,
    "api_responses": API_RESPONSES,
    "raw_articles": RAW_ARTICLES,
    "archive": ARCHIVE,
}
