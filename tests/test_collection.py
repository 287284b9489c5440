"""A lasting store over separate runs, and the comparison of lexicons."""

from decimal import Decimal

from pyspark.sql import functions as F

from presswatch.operators.store import ArticleStore
from presswatch.plans import collection, ingest
from presswatch.plans.sentiment import lexicon_switch
from presswatch.sources.lexicon import read_lexicon
from presswatch.sources.tables import read_rules, read_table, table_path


def test_runs_build_up_one_store(spark, tables_dir, tmp_path):
    store = ArticleStore(spark, str(tmp_path / "store"), base=table_path(tables_dir, "news"))

    def runs():
        return [collection.collection_run(spark, store.root, tables_dir, run) for run in collection.RUNS]

    news = {r.id: r for r in read_table(spark, tables_dir, "news").collect()}
    first = runs()
    after = {r.id: r for r in store.news().collect()}
    assert len(after) == len(news) + first[0] + first[1]
    for i, old in news.items():
        assert after[i] == old or (old.sentiment is None and after[i][:-1] == old[:-1])
    assert all(r.sentiment for r in after.values())
    urls = [r.url for i, r in after.items() if r.url is not None]
    assert len(urls) == len(set(urls))
    assert first[0] == ingest.run_api_backfill_ingest(spark, tables_dir).count()

    second = runs()
    added = [r for r in store.news().collect() if r.id not in after]
    assert len(added) == second[0] and second[1] == 0 and all(r.url is None for r in added)
    assert sorted(r.rows for r in store.runs().collect()) == sorted(first + second)


def test_lexicon_file(spark, tmp_path):
    # Made-up ratings; the second word holds quotes and a backslash.
    lines = ["good\t1.9\t0.5\t[2, 2]", ":'\\\"\t-1.25\t0.1\t[-1]", ""]
    (tmp_path / "lexicon.txt").write_text("\n".join(lines))
    got = {tuple(r) for r in read_lexicon(spark, str(tmp_path / "lexicon.txt")).collect()}
    assert got == {("good", Decimal("1.90")), (":'\\\"", Decimal("-1.25"))}


def test_lexicon_switch_counts_every_labelled_article(spark, tables_dir):
    news, rules = read_table(spark, tables_dir, "news"), read_rules(spark, tables_dir)
    labelled = news.filter(F.col("sentiment").isNotNull()).count()
    got = lexicon_switch(news, read_table(spark, tables_dir, "lexicon"), rules).collect()
    assert sum(r.n for r in got) == labelled
    none = lexicon_switch(news, read_table(spark, tables_dir, "lexicon").limit(0), rules).collect()
    assert {r.new_label for r in none} <= {"neutral", "positive", "negative"} and sum(r.n for r in none) == labelled
