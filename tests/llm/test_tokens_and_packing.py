"""Token counts and packed sequences against the tokenizer library."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from presswatch.llm import packing
from presswatch.llm.token_counts import PieceCounts, with_token_counts
from presswatch.llm.tokenizing import load_encoding, token_ids, tokenizer_file

FILE = tokenizer_file("byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def library():
    return LIBRARY


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\t'sre1a.!")), max_size=40))
def test_ids_and_counts_equal_the_library(text):
    ids = LIBRARY.encode(text, add_special_tokens=False).ids
    encoding = load_encoding(FILE)
    got = encoding.encode(text, allowed_special="all")
    assert PieceCounts(encoding).total(text) == len(got)
    assert ids == got


@pytest.mark.parametrize("space", [" ", "\n", " \u3000\t"])
@pytest.mark.parametrize("end", ["", "end", "\x1cend", "<|endoftext|>end", "!\n\n end"])
def test_very_long_white_space(library, space, end):
    text = "It's a start" + space * (1_500_000 // len(space)) + end
    want = library.encode(text, add_special_tokens=False).ids
    encoding = load_encoding(FILE)
    assert token_ids(encoding, text).tolist() == want
    assert PieceCounts(encoding).total(text) == len(want)


def test_counts_of_odd_texts(odd_docs, no_docs, library):
    rows = with_token_counts(odd_docs, FILE, limit=512).collect()
    for r in rows:
        text = r.text or ""
        assert r.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.over_limit) == (len(text.encode()), r.n_tokens > 512)
    assert len(rows) == odd_docs.count() and rows[0].copy == "x"
    assert with_token_counts(no_docs, FILE, limit=512).count() == 0


def check_packed(rows, docs, library, capacity):
    pieces = Counter()
    for text in docs:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        first = (len(ids) - 1) % capacity + 1
        borders = [0, *range(first, len(ids) + 1, capacity)]
        for i, (a, b) in enumerate(zip(borders, borders[1:])):
            pieces[i, a, b - a, zlib.crc32(ids[a:b].tobytes())] += 1
    assert Counter((r.piece, r.start, r.length, r.ids_crc32) for r in rows) == pieces
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= capacity
    return len(filled), -(-sum(filled.values()) // capacity)


def test_packing_keeps_every_token(spark, small_dir, odd_docs, no_docs, library):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = [r.text for r in docs.select("text").collect()]
    used, least = check_packed(packing.pack_documents(docs, FILE).collect(), texts, library, 1024)
    assert used <= least + 2
    ordered = packing.pack_in_order(docs, FILE).collect()
    assert check_packed(ordered, texts, library, 1024)[0] == used
    # Sequences are numbered in the order of their first documents.
    place = {r.doc_id: i for i, r in enumerate(docs.collect())}
    first = {}
    for r in ordered:
        first[r.sequence_id] = min(first.get(r.sequence_id, len(place)), place[r.doc_id])
    assert sorted(first) == list(range(used)) and [first[i] for i in range(used)] == sorted(first.values())
    check_packed(packing.pack_documents(odd_docs, FILE, 64).collect(), [r.text for r in odd_docs.collect()], library, 64)
    assert packing.pack_documents(no_docs, FILE).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 300), max_size=50))
def test_plans_use_every_length_once(counts):
    used = Counter()
    for lengths, times in packing.plan_sequences(counts, 50):
        assert sum(lengths) <= 50 and times > 0
        for n in lengths:
            used[n] += times
    assert used == Counter(counts)


def test_gaps_are_filled_exactly():
    plan = packing.plan_sequences({90: 1, 94: 1, 10: 1, 2: 3, 88: 1, 7: 1, 5: 1}, 100)
    assert {(90, 10), (94, 2, 2, 2), (88, 7, 5)} == {lengths for lengths, _ in plan}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_exact_combinations_cost_no_sequence(spark, folder):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet"))
    pieces = packing.token_pieces(docs, FILE, 1024, 2)
    counts = {n: c for n, c in pieces.groupBy("length").count().collect()}
    plan = packing.plan_sequences(counts, 1024)
    best_fit = packing._best_fit(packing._Stock(counts, 1024), 1024)
    assert sum(times for _, times in plan) <= sum(times for _, times in best_fit)
