"""Spelling variants against a comparison of all words."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from presswatch.llm import spelling

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def shorter(word):
    return {(word[:i] + word[i + 1 :], i) for i in range(len(word))}


def grouped(counts):
    """Every word's row, from words that meet in what one deletion leaves."""
    near = defaultdict(set)
    replaced, whole = defaultdict(set), set(counts)
    for word in counts:
        for rest, at in shorter(word):
            replaced[rest, at].add(word)
            if rest in whole:
                near[word].add(rest)
                near[rest].add(word)
    for words in replaced.values():
        for word in words:
            near[word] |= words - {word}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None
    rows = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(rows)


def found(spark, counts):
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    return sorted(tuple(r) for r in spelling.spelling_variants(frame).select(COLUMNS).collect())


@pytest.mark.parametrize("cell", [4096, 2])
def test_variants_equal_brute_force(spark, small_dir, monkeypatch, cell):
    monkeypatch.setattr(spelling, "_CELL", cell)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    counts = {r.word: r.n for r in spelling.word_counts(docs).where("length(word) >= 6").collect()}
    # Made-up misspellings, chains of forms, ties and words of one letter.
    counts |= {"spelling": 1000, "speling": 100, "spelin": 10, "spelixn": 1, "spellingg": 100, "aaaaaaaa": 9, "aaaaaaa": 900}
    counts |= {"éléphant": 50, "éléphznt": 5, "elephant": 50, "abababab": 30, "babababa": 3, "bababab": 400, "abababa": 400}
    want = grouped(counts)
    assert sum(r[4] > 0 for r in want) > 50
    assert found(spark, counts) == want


def test_words_are_counted_over_whole_texts(spark, odd_docs, no_docs):
    texts = [r.text or "" for r in odd_docs.collect()]
    want = Counter()
    for text in texts:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        want.update("".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for c in lowered).split())
    assert {r.word: r.n for r in spelling.word_counts(odd_docs).collect()} == want
    none = spelling.word_counts(no_docs)
    assert none.count() == 0 and spelling.spelling_variants(none).count() == 0


@given(st.text("ab", min_size=4, max_size=9), st.integers(0, 8), st.sampled_from(["a", "b", "c", ""]), st.booleans())
@settings(max_examples=500, deadline=None)
def test_one_edit_leaves_a_pivot_in_the_prefix(word, at, letter, longer):
    at %= len(word)
    other = word[:at] + letter + word[at + (not longer) :]
    if other == word or len(other) < 4:
        return
    counts = [i * 7919 % 13 for i in range(1 << 16)]
    rare = {w: spelling.prefix(w, counts) for w in (word, other)}

    def meets(a, b):
        grown = len(b) - len(a)
        shifts = {0, grown}
        return any((count, gram, place + s) in rare[b] for count, gram, place in spelling.pivots(rare[a]) for s in shifts)

    assert meets(word, other) or meets(other, word)
    a, b = sorted(place for _, _, place in spelling.pivots(rare[word]))
    assert b - a >= 2
