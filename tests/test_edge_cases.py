"""Hand-worked cases for dates, labels, reports and sentiment."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from presswatch.config import RunParams, Watchlist
from presswatch.functions.dates import store_timestamp, utc_timestamp
from presswatch.operators import reports as R
from presswatch.operators.classify import classify, label_for_store
from presswatch.operators.sentiment import SentimentRules, sentiment_label, sentiment_scores
from presswatch.schemas import LEXICON

from .builders import news_rows, raw_rows, watchlist_df

AS_OF = dt.datetime(2025, 1, 15, 12, 0)


@pytest.mark.parametrize(
    "raw, cut, utc",
    [
        ("2025-03-01T10:00:00Z", dt.datetime(2025, 3, 1, 10), dt.datetime(2025, 3, 1, 10)),
        ("2025-03-01T10:00:00+03:00", dt.datetime(2025, 3, 1, 10), dt.datetime(2025, 3, 1, 7)),
        ("2025-03-01T10:00:00.123Z", dt.datetime(2025, 3, 1, 10), dt.datetime(2025, 3, 1, 10)),
        ("2025-03-01T10:00:00.5-05:00", dt.datetime(2025, 3, 1, 10), dt.datetime(2025, 3, 1, 15)),
        ("2025-3-1T1:2:3", dt.datetime(2025, 3, 1, 1, 2, 3), dt.datetime(2025, 3, 1, 1, 2, 3)),
        ("2025-03-01T10:00:00-05:00", AS_OF, dt.datetime(2025, 3, 1, 15)),
        ("2025-03-01 10:00:00", AS_OF, AS_OF),
        ("2025-03-01", AS_OF, AS_OF),
        ("2025-02-30T10:00:00", AS_OF, AS_OF),
        ("2025-003-01T10:00:00", AS_OF, AS_OF),
        ("", AS_OF, AS_OF),
        (None, AS_OF, AS_OF),
    ],
)
def test_date_rules(spark, raw, cut, utc):
    df = spark.createDataFrame([(raw,)], "raw string")
    as_of = RunParams().as_of_col()
    c, c_fb = store_timestamp(F.col("raw"), as_of)
    u, u_fb = utc_timestamp(F.col("raw"), as_of)
    row = df.select(c.alias("c"), c_fb.alias("cf"), u.alias("u"), u_fb.alias("uf")).first()
    assert (row.c, row.u) == (cut, utc)
    assert row.cf == (cut == AS_OF)


@pytest.mark.parametrize(
    "title, content, feed_label, api_label",
    [
        ("VORLAKIS's plan", "", "Vorlakis", "Vorlakis"),
        ("Ostrenko speaks", "", "Ostrenko", "Vorlakis"),
        ("Vorlakis calls", "Ostrenko answers", "Mixed", "Vorlakis"),
        ("Talks with Qiao", "Venlun arrives", "Qiao", "Vorlakis"),
        ("Qiao Ven leads", "", "Qiao", "Vorlakis"),
        ("News", '<a href="/vorlakis">more</a>', "Vorlakis", "Vorlakis"),
        ("ex-Vorlakis aide", "", "Vorlakis", "Vorlakis"),
        ("Qiao speaks", "", None, None),
        ("QiaoVenlun", "", None, None),
        ("A vorlakisism", "", None, None),
        ("évorlakis", "", None, None),
        ("Ворлакис", "", None, None),
    ],
)
def test_labels(spark, title, content, feed_label, api_label):
    wl = Watchlist.from_df(watchlist_df(spark))
    rows = raw_rows(
        spark,
        [
            {"seq": 1, "title": title, "content": content},
            {"seq": 2, "title": title, "content": content, "origin": "api", "searched": "Vorlakis"},
        ],
    )
    got = {r.seq: r.politician for r in label_for_store(classify(rows, wl)).collect()}
    assert got.get(1) == feed_label
    assert got.get(2) == api_label


def _news(spark, rows):
    return news_rows(
        spark,
        [
            (i, src, "t", f"https://r.example/{i}", ts, "", pol, sent)
            for i, (src, ts, pol, sent) in enumerate(rows)
        ],
    )


def test_trailing_mean_and_running_total(spark):
    wl = Watchlist.from_df(watchlist_df(spark))
    def day(d):
        return dt.datetime(2024, 10, d, 9)

    rows = (
        [("s", day(1), "Vorlakis", None)] * 3
        + [("s", day(2), "Vorlakis", None)] * 6
        + [("s", day(5), "Mixed", None)]
        + [("s", day(6), "Vorlakis", None)] * 9
    )
    counts = R.coverage_counts(R.date_window(_news(spark, rows), RunParams()), RunParams())
    means = {
        r.day.day: r.mean for r in R.mentions_timeline(counts, wl).filter("politician = 'Vorlakis'").collect()
    }
    assert means == {1: None, 2: None, 5: 3.0, 6: 5.0}
    totals = {
        r.day.day: r.total for r in R.cumulative_mentions(counts, wl).filter("politician = 'Vorlakis'").collect()
    }
    assert totals == {1: 3, 2: 9, 5: 9, 6: 18}


def test_window_ends_are_kept_and_shares_sum_to_100(spark):
    wl = Watchlist.from_df(watchlist_df(spark))
    params = RunParams()
    rows = [
        ("s", dt.datetime(2024, 9, 1), "Vorlakis", "positive"),
        ("s", AS_OF, "Vorlakis", "positive"),
        ("s", dt.datetime(2024, 10, 1), "Vorlakis", "negative"),
        ("s", dt.datetime(2024, 10, 1), "Vorlakis", "neutral"),
        ("s", dt.datetime(2024, 10, 1), "Vorlakis", None),
        ("s", dt.datetime(2024, 8, 31, 23, 59, 59), "Vorlakis", "negative"),
    ]
    window = R.date_window(_news(spark, rows), params)
    assert window.count() == 5
    shares = {r.sentiment: r.pct for r in R.sentiment_share(R.coverage_counts(window, params), wl).collect()}
    assert shares == {"positive": 50.0, "negative": 25.0, "neutral": 25.0}


def test_weekday_pattern_always_has_seven_days(spark):
    wl = Watchlist.from_df(watchlist_df(spark))
    params = RunParams()
    empty = _news(spark, [("s", dt.datetime(2020, 1, 1), "Vorlakis", None)])
    rows = R.weekday_pattern(R.coverage_counts(R.date_window(empty, params), params), wl).collect()
    assert len(rows) == 28 and all(r.n == 0 for r in rows)
    assert {r.weekday_no: r.weekday for r in rows}[1] == "Monday"
    assert {r.weekday_no: r.weekday for r in rows}[7] == "Sunday"


def test_recent_heatmap_crosses_new_year_in_date_order(spark):
    wl = Watchlist.from_df(watchlist_df(spark))
    params = RunParams()
    rows = [
        ("s", dt.datetime(2024, 12, 16, 11, 59), "Vorlakis", None),  # just before the cutoff
        ("s", dt.datetime(2024, 12, 16, 12, 0), "Vorlakis", None),
        ("s", dt.datetime(2024, 12, 31, 8), "Mixed", None),
        ("s", dt.datetime(2025, 1, 2, 8), "Ostrenko", None),
    ]
    counts = R.coverage_counts(R.date_window(_news(spark, rows), params), params)
    got = [
        (r.day_label, r.n)
        for r in R.recent_heatmap(counts, wl).filter("politician = 'Vorlakis'").orderBy("day").collect()
    ]
    assert got == [("12-16", 1), ("12-31", 0), ("01-02", 0)]


def test_top_sources_ties_break_by_source(spark):
    wl = Watchlist.from_df(watchlist_df(spark))
    params = RunParams(top_sources=2)
    t = dt.datetime(2024, 10, 1)
    rows = [("b", t, "Vorlakis", None), ("a", t, "Mixed", None), ("c", t, "Qiao", None), ("c", t, "Qiao", None)]
    counts = R.coverage_counts(R.date_window(_news(spark, rows), params), params)
    got = sorted({(r.rank, r.source, r.total) for r in R.top_sources(counts, wl, params).collect()})
    assert got == [(1, "c", 2), (2, "a", 1)]


RULES = SentimentRules(
    boosters={"very": 0.293, "kinda": -0.293, "kind of": -0.293},
    factors={"not": -0.74, "never": -0.74, "without": -0.74, "never so": 1.25, "without doubt": 1.0, "least": -0.74, "at least": 1.0},
    idioms={"good grief": -1.2},
)


def _scores(spark, texts, lexicon):
    lex = spark.createDataFrame([(w, v) for w, v in lexicon.items()], LEXICON)
    articles = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "id long, title string, content string")
    return {r.id: r.compound for r in sentiment_scores(articles, lex, RULES).collect()}


def test_sentiment_rules(spark):
    from decimal import Decimal

    lexicon = {"good": Decimal("1.90"), "bad": Decimal("-2.50")}
    texts = [
        "a good day",  # 1.9
        "a GOOD day",  # caps in mixed text: 1.9 + 0.733
        "very good",  # booster: 1.9 + 0.293
        "not good",  # negation: 1.9 * -0.74
        "good but bad",  # 0.5 * 1.9 + 1.5 * -2.5
        "good!!",  # 1.9 + 2 * 0.292
        "nothing here",  # no lexicon word
        "never so good",  # emphasis, not negation
        "without doubt good",  # no change
        "the least good",  # negated
        "at least good",  # not negated
        "kinda good",  # dampened
        "Kind of good",  # dampened by a phrase
        "good grief, not",  # the idiom's valence, not that of its word
        "very\u00a0good",  # a no-break space parts words
    ]
    got = _scores(spark, texts, lexicon)

    def c(s):
        return round(s / (s * s + 15) ** 0.5, 4)

    assert got == {
        0: c(1.9),
        1: c(1.9 + 0.733),
        2: c(1.9 + 0.293),
        3: c(1.9 * -0.74),
        4: c(0.5 * 1.9 + 1.5 * -2.5),
        5: c(1.9 + 2 * 0.292),
        6: 0.0,
        7: c(1.9 * 1.25),
        8: c(1.9),
        9: c(1.9 * -0.74),
        10: c(1.9),
        11: c(1.9 - 0.293),
        12: c(1.9 - 0.293),
        13: c(-1.2),
        14: c(1.9 + 0.293),
    }


def test_sentiment_thresholds_are_neutral(spark):
    df = spark.createDataFrame([(0.2001,), (0.2,), (-0.2,), (-0.2001,)], "c double")
    got = [r.s for r in df.select(sentiment_label(F.col("c")).alias("s")).collect()]
    assert got == ["positive", "neutral", "neutral", "negative"]


def test_keyword_search_phrase_boundaries(spark):
    from presswatch.config import Person
    from presswatch.schemas import ARCHIVE
    from presswatch.sources.archive import keyword_search

    people = Watchlist(
        (
            Person(1, "Qiao", '"Qiao Venlun"', r"\bqiao\b"),
            Person(2, "Dot", "a.b (c)", r"\ba\.b\b"),
        )
    )
    t = dt.datetime(2024, 10, 5, 12)
    titles = [
        "Qiao Venlun's visit",  # matches: an apostrophe is not a word character
        "QIAO VENLUN arrives",  # matches: case never matters
        "Qiao  Venlun",  # no: white space is matched exactly
        "xQiao Venlun",  # no: a letter before the phrase
        "Qiao Venlun_2",  # no: an underscore after the phrase
        "see a.b (c) here",  # matches: the query is taken literally
        "see axb (c) here",  # no: '.' is not a wildcard
    ]
    rows = [(i, "s", title, None, t, "", "en") for i, title in enumerate(titles)]
    rows.append((100, "s", "Qiao Venlun", None, t, "", "de"))  # no: language
    rows.append((101, "s", "Qiao Venlun", None, t, "", None))  # no: no language
    archive = spark.createDataFrame(rows, ARCHIVE)
    got = {(r.entity, r.seq) for r in keyword_search(archive, people, RunParams()).collect()}
    assert got == {("Qiao", 0), ("Qiao", 1), ("Dot", 5)}


def test_keyword_search_keeps_the_newest_per_window(spark):
    from presswatch.config import Person
    from presswatch.schemas import ARCHIVE
    from presswatch.sources.archive import keyword_search

    people = Watchlist((Person(1, "Vorlakis", "Vorlakis", r"\bvorlakis\b"),))
    rows = [
        (i, "s", "Vorlakis", None, dt.datetime(2024, 10, 1) + dt.timedelta(hours=i % 5), "", "ru")
        for i in range(12)
    ]
    archive = spark.createDataFrame(rows, ARCHIVE)
    got = [
        (r.rank, r.seq)
        for r in keyword_search(archive, people, RunParams(per_window_limit=3)).orderBy("rank").collect()
    ]
    # Newest first (hour 4: seq 4 and 9), ties by seq.
    assert got == [(1, 4), (2, 9), (3, 3)]


def test_python_style_patterns_work(spark):
    from presswatch.config import Person
    from presswatch.functions.text import java_regex

    assert java_regex(r"(?P<w>qiao)\s+(?P=w)\Z") == r"(?<w>qiao)\s+\k<w>\z"
    wl = Watchlist((Person(1, "Echo", "Echo", r"\b(?P<w>echo)\s+(?P=w)\b"),))
    rows = raw_rows(spark, [{"seq": 1, "title": "Echo echo!"}, {"seq": 2, "title": "echo once"}])
    got = {r.seq: r.label for r in classify(rows, wl).collect()}
    assert got == {1: "Echo"}
