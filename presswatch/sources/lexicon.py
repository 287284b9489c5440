"""Sentiment lexicons in the public tab-separated text format: one word a
line, with its mean valence, the standard deviation and the single ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.schemas import LEXICON


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Words and mean valences of a lexicon file.  Lines are read as plain
    text, since words may hold quotes and backslashes; blank lines are
    skipped and a valence that is no number is an error."""
    fields = F.split("value", "\t")
    return (
        spark.read.text(path)
        .filter(F.trim("value") != "")
        .select(F.get(fields, 0).alias("token"), F.get(fields, 1).cast(LEXICON["valence"].dataType).alias("valence"))
    )
