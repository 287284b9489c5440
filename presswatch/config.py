"""Run parameters and the tracked-people watchlist."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Label given to an article that names two or more tracked people.
MIXED = "Mixed"

# Sentiment labels, in report order.
SENTIMENTS = ("positive", "neutral", "negative")

def utc(*parts: int) -> datetime:
    """A timezone-aware UTC datetime (naive datetimes would be read in the
    Python process's local zone by PySpark)."""
    return datetime(*parts, tzinfo=timezone.utc)


@dataclass(frozen=True)
class RunParams:
    """Parameters shared by the ingest and report jobs.

    ``start`` opens the report window and the backfill; ``as_of`` is "now":
    it closes the report window, stamps articles whose date cannot be read
    and ends the backfill.  Both ends of the window are included.
    """

    start: datetime = field(default_factory=lambda: utc(2024, 9, 1))
    as_of: datetime = field(default_factory=lambda: utc(2025, 1, 15, 12, 0, 0))
    positive_above: float = 0.2
    negative_below: float = -0.2
    recent_days: int = 30
    per_window_limit: int = 100
    top_sources: int = 20
    top_sentiment_sources: int = 15
    late_days: int = 20
    trending_words: int = 20
    usual_days: int = 28
    # Ingest dates: False keeps the store's rule (zone cut off, wall time
    # kept); True applies the zone offset and stores true UTC instants.
    apply_offset: bool = False

    def start_col(self) -> Column:
        return F.lit(self.start).cast("timestamp")

    def as_of_col(self) -> Column:
        return F.lit(self.as_of).cast("timestamp")


@dataclass(frozen=True)
class Person:
    pos: int
    name: str
    query: str
    pattern: str


@dataclass(frozen=True)
class Watchlist:
    """Tracked people in display order (``entity_pos``)."""

    people: tuple[Person, ...]

    @classmethod
    def from_df(cls, df: DataFrame) -> "Watchlist":
        rows = df.select("entity_pos", "name", "query", "pattern").orderBy("entity_pos").collect()
        return cls(tuple(Person(r.entity_pos, r.name, r.query, r.pattern) for r in rows))

    @property
    def names(self) -> list[str]:
        return [p.name for p in self.people]

    @property
    def labels(self) -> list[str]:
        """Every stored label: each person, then ``Mixed``."""
        return self.names + [MIXED]

    @property
    def mixed_rank(self) -> int:
        return len(self.people) + 1

    def rank_of(self, label: Column) -> Column:
        """Bucket rank of a label: the person's ``entity_pos``; Mixed last."""
        expr = F.when(label == F.lit(MIXED), F.lit(self.mixed_rank))
        for p in self.people:
            expr = expr.when(label == F.lit(p.name), F.lit(p.pos))
        return expr.cast("int")

    def pos_of(self, name: Column) -> Column:
        """``entity_pos`` of a person's name, null for anything else."""
        expr = F.lit(None).cast("int")
        for p in reversed(self.people):
            expr = F.when(name == F.lit(p.name), F.lit(p.pos)).otherwise(expr)
        return expr.cast("int")
