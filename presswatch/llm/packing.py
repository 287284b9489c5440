"""Packing token sequences of documents into training sequences."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.llm.tables import hash_fraction, running_total, stored
from presswatch.llm.tokenizing import load_encoding, token_ids
from presswatch.operators.numbering import number_rows

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")
#: Lengths that share a sequence, and the number of such sequences.
Bins = list[tuple[tuple[int, ...], int]]
#: The widest gap, as a share of a sequence, that is filled exactly.
_GAP = 1 / 8
#: More than any number of pieces of one length.
_RANKS = 1 << 44


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, *keep: str) -> DataFrame:
    """Cut every document's token ids, closed by ``end_id``, into pieces of at
    most ``capacity`` tokens; only the first of several may be shorter.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` and
    ``length`` in the document's ids and ``ids_crc32``, the CRC-32 of the ids
    as little-endian unsigned 32-bit numbers.  Null and empty texts consist of
    ``end_id`` alone.  Repeated rows give repeated pieces.  Columns named in
    ``keep`` are kept.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer)
        for batch in batches:
            owners, rows = [], []
            for row, text in enumerate(batch.column("text")):
                ids = token_ids(encoding, text.as_py() or "").astype("<u4")
                ids = np.append(ids, np.uint32(end_id))
                borders = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(borders, borders[1:])):
                    owners.append(row)
                    rows.append((piece, a, b - a, zlib.crc32(ids[a:b])))
            piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 4).T
            owner = pa.array(owners, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(owner), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                 pa.array(crc), *(batch.column(name).take(owner) for name in keep)],
                names=[*PIECE_COLUMNS, *keep],
            )

    schema = ", ".join([PIECES, *(f"{f.name} {f.dataType.simpleString()}" for f in docs.select(*keep).schema)])
    return docs.select(F.col("doc_id").cast("long"), "text", *keep).mapInArrow(cut, schema)


class _Stock:
    """How many pieces of each length are left, and combinations of them."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.bins: Bins = []

    def use(self, lengths: tuple[int, ...]) -> bool:
        """Fill as many sequences with ``lengths`` as the stock allows."""
        times = min(int(self.left[n]) // lengths.count(n) for n in lengths)
        if times:
            for n in lengths:
                self.left[n] -= times
            self.bins.append((lengths, times))
        return times > 0

    def pairs(self, total: int) -> Iterator[tuple[int, int]]:
        """Lengths in stock that add up to ``total``, most even pairs first:
        short pieces fill what nothing else does, so they are spared."""
        larger = np.arange((total + 1) // 2, total)
        for a in larger[(self.left[larger] > 0) & (self.left[total - larger] > 0)]:
            yield int(a), int(total - a)

    def fill(self, length: int, gap: int) -> bool:
        """Use one, two or three lengths that exactly fill the gap that
        ``length`` leaves."""
        if self.left[gap] and self.use((length, gap)):
            return True
        if any(self.use((length, *pair)) for pair in self.pairs(gap)):
            return True
        there = (self.left > 0).astype(np.int64)
        sums = np.convolve(there[:gap], there[:gap])[: gap + 1] > 0  # of two lengths
        thirds = np.arange((gap + 2) // 3, gap - 1)
        for c in thirds[(there[thirds] > 0) & sums[gap - thirds]] if gap > 2 else ():
            if any(self.use((length, int(c), *pair)) for pair in self.pairs(int(gap - c))):
                return True
        return False


def _best_fit(stock: _Stock, capacity: int) -> Bins:
    """Each length, longest first, goes where the least room remains."""
    room: dict[int, Bins] = defaultdict(list)
    for length in range(capacity, 0, -1):
        left = int(stock.left[length])
        while left:
            gap = min((g for g, bins in room.items() if g >= length and bins), default=None)
            if gap is None:
                each = capacity // length
                full, rest = divmod(left, each)
                for lengths, times in (((length,) * each, full), ((length,) * rest, int(rest > 0))):
                    if times:
                        room[capacity - sum(lengths)].append((lengths, times))
                left = 0
            else:
                lengths, times = room[gap].pop()
                used = min(times, left)
                if times > used:
                    room[gap].append((lengths, times - used))
                room[gap - length].append(((*lengths, length), used))
                left -= used
    return [b for bins in room.values() for b in bins]


def plan_sequences(counts: dict[int, int], capacity: int) -> Bins:
    """Which lengths share a sequence, and how many sequences look so.

    Longest first, each length that leaves a gap of at most ``_GAP`` of a
    sequence is joined with one, two or three others that exactly fill it, as
    often as the counts allow; what is left is packed best fit.  Exact
    combinations for wider gaps would use up pieces that the rest needs.  Only
    counts by length matter: the work depends on ``capacity`` and not on the
    number of pieces.
    """
    stock = _Stock(counts, capacity)
    stock.use((capacity,))
    for length in range(capacity - 1, int(capacity * (1 - _GAP)), -1):
        while stock.left[length] and stock.fill(length, capacity - length):
            pass
    return stock.bins + _best_fit(stock, capacity)


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the sequence of at most ``capacity``
    tokens that holds the piece, and its place there, without gaps.

    Only the counts by length, at most ``capacity`` numbers, reach the driver.
    Each piece then finds its sequence from its rank among the pieces of its
    length.  ``pieces`` is read several times: pass a stored table.  Lengths
    must lie between 1 and ``capacity``.
    """
    counts = {n: c for n, c in pieces.groupBy(length).count().collect()}
    if counts and not (1 <= min(counts) and max(counts) <= capacity):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    taken: dict[int, int] = defaultdict(int)
    places, first = [], 0
    for lengths, times in plan_sequences(counts, capacity):
        offset = 0
        for n in lengths:
            places.append((n * _RANKS + taken[n], first, offset))
            taken[n] += times
            offset += n
        first += times
    starts, sequences, offsets = np.array(sorted(places), np.int64).reshape(-1, 3).T

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        wanted = lengths.to_numpy(np.int64) * _RANKS + ranks.to_numpy(np.int64)
        at = np.searchsorted(starts, wanted, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + wanted - starts[at], "offset": offsets[at]})

    others = [c for c in pieces.columns if c != length]
    ranked = running_total(
        pieces.withColumn("_spread", hash_fraction(*others)), [length], "_spread", others, F.lit(1), "_rank"
    )
    return (
        ranked.withColumn("_place", place(length, "_rank"))
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """The pieces of all documents with the sequences that hold them."""
    return pack(stored(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces"), capacity)


def pack_in_order(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Like :func:`pack_documents`, with the sequences numbered from 0 in the
    order in which ``docs`` are stored: a sequence stands where its first
    document does."""
    placed = docs.select("doc_id", "text", F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_row"))
    pieces = stored(token_pieces(placed, tokenizer, capacity, end_id, "_file", "_row"), "token-pieces")
    packed = stored(pack(pieces, capacity), "packed-pieces")
    first = packed.groupBy("sequence_id").agg(F.min(F.struct("_file", "_row")).alias("_first"))
    numbers = number_rows(first.select("sequence_id", "_first.*"), ["_file", "_row", "sequence_id"], 0, "_number")
    return packed.join(numbers.select("sequence_id", "_number"), "sequence_id").select(
        *PIECE_COLUMNS, F.col("_number").alias("sequence_id"), "offset"
    )
