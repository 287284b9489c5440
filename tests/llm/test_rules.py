"""Text statistics against plain Python, and the cascade against all rules."""

import re
from collections import Counter

from pyspark.sql import functions as F

from presswatch.llm import rules
from presswatch.llm.queries import run_quality_rules

WORD = r"[^\x20\x09-\x0D]+"


def statistics(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_statistics_equal_plain_python(spark, odd_docs, small_dir):
    texts = ["a b c a b c", "a a a a", "a b c x a b c d b c d", "\n\n one\n one\none \n\t\none", "  # | 中文\x0b\x0cend\r\n"]
    made = spark.createDataFrame([(t,) for t in texts], "text string")
    given = spark.read.parquet(f"{small_dir}/documents.parquet").select("text")
    for docs in (made, odd_docs, given):
        rows = rules.text_statistics(docs).select("text", *COUNTS).collect()
        assert [tuple(r)[1:] for r in rows] == [statistics(r.text) for r in rows]


def test_cascade_rejects_what_any_rule_rejects(spark, odd_docs, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("text").unionByName(odd_docs.select("text"))
    order = rules.measure_rules(docs, rules.RULES, sample=100, runs=1)
    docs = rules.text_statistics(docs)
    assert {f.name for f in order} == set(rules.RULES)
    assert [f.worth for f in order] == sorted((f.worth for f in order), reverse=True)
    single = [F.coalesce(F.expr(rule), F.lit(False)).alias(name) for name, rule in rules.RULES.items()]
    for steps in (order, order[::-1]):
        rows = docs.select(rules.failed_rule(rules.RULES, steps).alias("failed"), *single).collect()
        assert any(r.failed for r in rows)
        for r in rows:
            assert r.failed == next((f.name for f in steps if r[f.name]), None)


def test_later_rules_are_not_worked_out(spark):
    # The second rule would raise an error if it were worked out.
    given = {"short": "n < 5", "never": "raise_error('worked out') IS NULL"}
    order = [rules.RuleFigures("short", 1, 1), rules.RuleFigures("never", 1, 0)]
    rows = spark.range(5).select(F.col("id").alias("n")).select(rules.failed_rule(given, order).alias("failed"))
    assert {r.failed for r in rows.collect()} == {"short"}


def test_good_texts_are_kept(spark, tables_dir):
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    rows = run_quality_rules(spark, tables_dir).where("NOT base_failed").join(labels, "doc_id").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert all(good) and sum(bad) < 0.1 * len(bad)


def test_without_texts(no_docs):
    order = rules.measure_rules(no_docs, rules.RULES, runs=1)
    assert rules.text_statistics(no_docs).select(rules.failed_rule(rules.RULES, order)).collect() == []
