"""Token counts without token ids."""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.llm.tokenizing import load_encoding, token_ids

#: Merges never cross a space that stands before other text, so the stretches
#: between such spaces are counted on their own.
_CUT = re.compile(r" (?=\S)")
#: A worker keeps the counts of this many pre-tokens, none longer than
#: ``_LONGEST`` characters, and then starts afresh.
_MOST_KEPT, _LONGEST = 1_000_000, 64


class PieceCounts(dict):
    """Number of pieces of each pre-token, worked out when first asked for."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding

    def count(self, text: str) -> int:
        if len(text) <= _LONGEST:  # a short list is made faster than an array
            return len(self.encoding.encode(text, allowed_special="all"))
        return len(token_ids(self.encoding, text))

    def __missing__(self, word: str) -> int:
        n = self.count(" " + word)
        if len(word) <= _LONGEST:
            if len(self) >= _MOST_KEPT:
                self.clear()
            self[word] = n
        return n

    def total(self, text: str) -> int:
        first, *words = _CUT.split(text)
        frequencies = Counter(words)
        return self.count(first) + sum(self[w] * n for w, n in frequencies.items())


_known: dict[str, PieceCounts] = {}


def token_count(text: Column | str, tokenizer: str) -> Column:
    """Tokens of ``text`` under the byte-level BPE file ``tokenizer``, without
    added begin or end tokens; special strings inside a text count as one.

    Each worker counts a distinct pre-token once and joins these counts to the
    pre-token frequencies of every document, so nothing is shuffled and no ids
    are kept.  Null and empty texts have no tokens.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if tokenizer not in _known:
            _known[tokenizer] = PieceCounts(load_encoding(tokenizer))
        total = _known[tokenizer].total
        return pd.Series([total(t) if t else 0 for t in texts], dtype="int64")

    return count(text)


def with_token_counts(docs: DataFrame, tokenizer: str, limit: int, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, whether there
    are more tokens than ``limit``.  Every row gets its own counts, repeated
    or not; columns of these names are replaced."""
    return (
        docs.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
        .withColumn("n_tokens", token_count(text, tokenizer))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
