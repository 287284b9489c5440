"""CSV export of store rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.schemas import NEWS, NEWS_COLUMNS

# Quoting as a spreadsheet expects: fields holding commas, quotes or line
# breaks are quoted, inner quotes doubled; null and '' are both empty.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


def export_csv(rows: DataFrame, out_dir: str) -> DataFrame:
    """Write ``rows`` (store columns) as a CSV folder with a header line; an
    empty input writes a header-only file.  Returns ``rows`` unchanged."""
    (
        rows.select(*NEWS_COLUMNS)
        .withColumn("published_at", F.date_format("published_at", "yyyy-MM-dd HH:mm:ss"))
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .csv(out_dir)
    )
    return rows.select(*NEWS_COLUMNS)


def read_csv_export(spark, out_dir: str) -> DataFrame:
    """Read an export back.  Empty fields come back as null for every column
    except the text columns, which are never null in the store and come back
    as ''."""
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .schema(NEWS)
        .csv(out_dir)
    )
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit("")).alias(c) if c in ("source", "title", "content") else F.col(c)
            for c in NEWS_COLUMNS
        ]
    )
