"""Reading the project's tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswatch.config import Watchlist
from presswatch.operators.sentiment import SentimentRules
from presswatch.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(tables_dir, name))


def read_watchlist(spark: SparkSession, tables_dir: str) -> Watchlist:
    return Watchlist.from_df(read_table(spark, tables_dir, "watchlist"))


def read_rules(spark: SparkSession, tables_dir: str) -> SentimentRules:
    return SentimentRules.from_df(read_table(spark, tables_dir, "sentiment_rules"))
