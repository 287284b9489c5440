"""Personal data.  All addresses and numbers here are made up for the tests."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from presswatch.llm import pii, tagger


def plain_patterns(text):
    """The patterns as written, with no care for speed."""
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((*m.span(), "email"))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if max(map(int, m[0].split("."))) <= 255:
            found.append((*m.span(), "ip"))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        total = sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(digits[::-1]))
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            found.append((*m.span(), "card"))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], pii.KINDS.index(s[2])))


pieces = st.sampled_from(["@", ".", "a", "b.c", "12", "255", "256", "007", "-", " ", "+1", "4111111111111111", "(", ")", "é", "٣", "\n"])


@settings(max_examples=1500, deadline=None)
@given(st.lists(pieces, max_size=25).map("".join))
def test_patterns_equal_their_plain_form(text):
    assert pii.pattern_spans(text) == plain_patterns(text)


def test_long_runs_take_no_longer_than_their_length():
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, "1." * 100_000, "+1" * 100_000):
        pii.pattern_spans(text + "@")


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = tagger.Tagger(3, hidden=3)
    model.weights = {k: w.astype(np.float64) + 0.1 for k, w in model.weights.items()}
    x, y = rng.integers(0, tagger.CLASSES, (6, 4)).astype(np.uint8), rng.integers(0, 3, (6, 4))
    slopes = model.slopes(x, y)[1]
    for name, weights in model.weights.items():
        at = tuple(rng.integers(0, n) for n in weights.shape)
        weights[at] += 1e-4
        high = model.slopes(x, y)[0]
        weights[at] -= 2e-4
        low = model.slopes(x, y)[0]
        weights[at] += 1e-4
        assert abs((high - low) / 2e-4 - slopes[name][at]) < 1e-4, name


def test_windows_are_reconciled():
    spans = [(10, 20, "email"), (15, 30, "email"), (28, 31, "ip"), (40, 44, "ip"), (44, 48, "ip")]
    assert pii.reconcile(spans) == [(10, 30, "email"), (40, 44, "ip"), (44, 48, "ip")]
    assert pii.with_additions([(5, 9, "card")], [(0, 5, "ip"), (8, 12, "phone")]) == [(0, 5, "ip"), (5, 9, "card")]


def test_tagger_finds_held_out_spans_and_leaves_other_text_alone(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("text", (pii.F.col("doc_id") % 2).alias("odd"))
    model = pii.train_tagger(docs.where("odd = 0"))
    texts = [r.text for r in docs.where("odd = 1").collect()]
    found, base = pii.tagged_spans(model, texts), [pii.pattern_spans(t) for t in texts]
    there = sum(map(len, base))
    hit = sum(len(set(f) & set(b)) for f, b in zip(found, base))
    assert there > 20 and hit > 0.6 * there
    clean = sum(bool(f) for f, b in zip(found, base) if not b)
    assert clean <= 0.02 * len(texts)


def test_odd_rows_and_redaction(odd_docs, no_docs):
    assert pii.train_tagger(no_docs) is None
    model = pii.train_tagger(odd_docs)
    rows = odd_docs.select("text", pii.personal_data(model).alias("p"), pii.redacted(model).alias("r")).collect()
    for r in rows:
        base = [(s.start, s.end, s.kind) for s in r.p.base]
        assert base == pii.pattern_spans(r.text or "") and set(r.p.base) <= set(r.p.spans)
        assert (r.r is None) == (r.text is None)
    hidden = next(r.r for r in rows if r.text and "ann@" in r.text)
    assert hidden.startswith("Mail <email> or call <phone>")
    assert no_docs.select(pii.personal_data(None)).count() == 0
