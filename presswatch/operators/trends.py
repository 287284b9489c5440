"""What coverage turns to: rising words, people named together and days of
unusual coverage."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswatch.config import RunParams, Watchlist
from presswatch.functions.text import article_text, entity_hits
from presswatch.operators.reports import date_window


def trending_terms(news: DataFrame, watchlist: Watchlist, params: RunParams) -> DataFrame:
    """Per tracked person, the ``trending_words`` words whose share of the
    person's articles rose most in the last ``recent_days``.

    A word is a run of letters and counts once per article.  Ranks compare the
    rises as whole numbers over the person's common denominator, so that equal
    rises are equal; ties go by word.
    """
    cutoff = params.as_of_col() - F.make_dt_interval(F.lit(params.recent_days))
    articles = (
        date_window(news, params)
        .filter(F.col("politician").isin(*watchlist.names))
        .withColumn("is_recent", F.col("published_at") >= cutoff)
    )
    counts = [F.count_if("is_recent").alias("recent"), F.count_if(~F.col("is_recent")).alias("earlier")]
    totals = articles.groupBy("politician").agg(*counts).toDF("politician", "all_recent", "all_earlier")

    letters = F.regexp_replace(F.concat_ws(" ", "title", "content"), r"\P{L}+", " ")
    words = F.array_distinct(F.split(F.lower(letters), " "))
    per_word = (
        articles.select("politician", "is_recent", F.explode(words).alias("word"))
        .filter(F.col("word") != "")
        .groupBy("politician", "word")
        .agg(*counts)
        .join(totals, "politician")
    )

    def whole(name: str):
        return F.col(name).cast("decimal(18,0)")

    def at_least_one(name: str):
        return F.greatest(whole(name), F.lit(1).cast("decimal(18,0)"))

    rise = F.col("recent") / at_least_one("all_recent").cast("double") - F.col("earlier") / at_least_one(
        "all_earlier"
    ).cast("double")
    exact = whole("recent") * at_least_one("all_earlier") - whole("earlier") * at_least_one("all_recent")
    by_rise = Window.partitionBy("politician").orderBy(F.desc("exact"), "word")
    return (
        per_word.withColumn("exact", exact)
        .filter(F.col("exact") > 0)
        .withColumn("rank", F.row_number().over(by_rise))
        .filter(F.col("rank") <= params.trending_words)
        .select("politician", "rank", "word", "recent", "earlier", rise.alias("rise"))
    )


def co_mentions(news: DataFrame, watchlist: Watchlist, params: RunParams) -> DataFrame:
    """Per month and pair of tracked people, how many articles name both.

    Articles are first counted by month and set of people named, so only these
    few counts are spread over the pairs.  Months with articles but without a
    joint mention keep a zero.
    """
    named = (
        date_window(news, params)
        .groupBy(
            F.date_format("published_at", "yyyy-MM").alias("month"),
            entity_hits(watchlist, article_text(F.col("title"), F.col("content"))).alias("hits"),
        )
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    pairs = [F.struct(F.lit(a).alias("person_a"), F.lit(b).alias("person_b")) for a, b in combinations(watchlist.names, 2)]
    no_pairs = F.array().cast("array<struct<person_a:string,person_b:string>>")
    both = F.array_contains("hits", F.col("person_a")) & F.array_contains("hits", F.col("person_b"))
    return (
        named.select("month", "hits", "articles", F.inline(F.array(*pairs) if pairs else no_pairs))
        .groupBy("month", "person_a", "person_b")
        .agg(F.sum(F.when(both, F.col("articles")).otherwise(0)).alias("n"))
    )


def coverage_spikes(news: DataFrame, watchlist: Watchlist, params: RunParams) -> DataFrame:
    """Days on which a tracked person got more articles than ``usual`` plus
    three standard deviations, with the outlet that had most of them.

    ``usual`` is the mean over the ``usual_days`` calendar days before, days
    without articles included; the first days of the report window have no such
    past and are left out.  With S and Q as the sum and the sum of squares of
    the k earlier counts, n > S/k + 3 sqrt(kQ - S^2)/k is compared in whole
    numbers, so equality is never a spike.
    """
    k = params.usual_days
    per_source = (
        date_window(news, params)
        .filter(F.col("politician").isin(*watchlist.names))
        .groupBy("politician", F.to_date("published_at").alias("day"), "source")
        .agg(F.count(F.lit(1)).alias("source_n"))
    )
    per_day = per_source.groupBy("politician", "day").agg(
        F.sum("source_n").alias("n"), F.min(F.struct((-F.col("source_n")).alias("less"), "source")).alias("top")
    )
    before = Window.partitionBy("politician").orderBy(F.unix_date("day")).rangeBetween(-k, -1)
    n = F.col("n").cast("decimal(12,0)")
    zero = F.lit(0).cast("decimal(12,0)")
    above = k * n - F.col("s")
    return (
        per_day.withColumn("s", F.coalesce(F.sum(n).over(before), zero))
        .withColumn("q", F.coalesce(F.sum(n * n).over(before), zero))
        .filter(F.col("day") >= F.date_add(F.to_date(params.start_col()), k))
        .filter((above > 0) & (above * above > 9 * (k * F.col("q") - F.col("s") * F.col("s"))))
        .select(
            "politician",
            "day",
            "n",
            (F.col("s").cast("double") / k).alias("usual"),
            F.col("top.source").alias("source"),
            (-F.col("top.less")).alias("source_n"),
        )
    )
