"""Quality rules for texts, run as a cascade that stops at the first failure.

Everything is a built-in expression over a text column, so texts are read
once and never leave their task.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.llm.tables import bounded_sample, let, stored

#: White space that separates words.
SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"

#: What a text must not be, as SQL over ``text`` and the columns of
#: :func:`text_statistics`.  Shares follow the usual rules for web text.
RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": r"n_dup_lines > 0.5 * regexp_count(text, '(?m)^.*[^ \\t-\\r].*$')",
    "wordless": r"regexp_count(text, '(?<![^ \\t-\\r])[^ \\t-\\r\\p{L}]+(?![^ \\t-\\r])') > 0.2 * n_words",
    "capitals": r"regexp_count(text, '\\p{Lu}') > 0.4 * regexp_count(text, '\\p{L}')",
    "cut_off_lines": r"regexp_count(text, '(?m)(\\.\\.\\.|…)[ \\t\\r]*$') > 0.3 * regexp_count(text, '(?m)^.*[^ \\t-\\r].*$')",
}


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word sequence that ``words`` holds twice
    or more, its first place included."""

    def again(windows: Column) -> Column:
        # Sorted by what stands there, so that places of equal windows meet.
        entries = F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("place")))
        return let(F.sort_array(entries), repeated_places)

    def repeated_places(entries: Column) -> Column:
        def equal(entry: Column, at: Column) -> Column:
            return F.coalesce(entry["window"] == F.get(entries, at)["window"], F.lit(False))

        found = F.filter(entries, lambda e, i: equal(e, i - 1) | equal(e, i + 1))
        return let(F.sort_array(F.transform(found, lambda e: e["place"])), covered)

    def covered(places: Column) -> Column:
        # A window covers three words, or those up to the next such window.
        ahead = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(ahead, F.lit(0), lambda total, n: total + n)

    def counted(found: Column) -> Column:
        starts = F.slice(found, 1, F.greatest(F.size(found) - 2, F.lit(0)))
        windows = F.transform(starts, lambda w, i: F.xxhash64(w, F.get(found, i + 1), F.get(found, i + 2)))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), again(w)).otherwise(0))

    return let(words, counted)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts of each whole ``text`` (null counts as empty), as longs.

    ``n_words``: runs of characters other than ASCII white space;
    ``word_chars``: their code points; ``n_symbols``: characters among
    ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier
    line; ``n_repeat_words``: see :func:`repeated_words`.  Columns of these
    names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.translate(text, SPACE, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, _SYMBOLS, "")),
        "n_dup_lines": let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
        "n_repeat_words": repeated_words(words),
    }
    return docs.withColumns({name: n.cast("long") for name, n in counts.items()})


@dataclass(frozen=True)
class RuleFigures:
    """What a rule did on the sample: seconds it took and the share of texts
    that it rejected."""

    name: str
    seconds: float
    rejected: float

    @property
    def worth(self) -> float:
        return self.rejected / self.seconds


def measure_rules(docs: DataFrame, rules: Mapping[str, str], sample: int = 2000, runs: int = 3) -> list[RuleFigures]:
    """Run every rule alone on a stored sample of at most ``sample`` texts and
    return the rules by rejections per second, most first.

    The least of ``runs`` times counts, less that of reading the same columns
    without a rule.  Equally good rules stay in the given order.
    """
    few = stored(text_statistics(stored(bounded_sample(docs.select("text"), sample, F.xxhash64("text")), "texts")), "rule-sample")

    def least(condition: str) -> tuple[float, float]:
        seconds, share = [], 0.0
        for _ in range(runs):
            start = time.perf_counter()
            share = few.agg(F.avg(_holds(condition).cast("double"))).first()[0] or 0.0
            seconds.append(time.perf_counter() - start)
        return min(seconds), share

    idle, _ = least("length(text) + n_words < 0")
    figures = []
    for name, condition in rules.items():
        seconds, rejected = least(condition)
        figures.append(RuleFigures(name, max(seconds - idle, 1e-3), rejected))
    return sorted(figures, key=lambda f: -f.worth)


def _holds(condition: str) -> Column:
    return F.coalesce(F.expr(condition), F.lit(False))


def failed_rule(rules: Mapping[str, str], order: list[RuleFigures]) -> Column:
    """The first rule in ``order`` that a text fails, null if it passes all.

    Later rules are not worked out for a text that an earlier one rejects.
    Whether a text fails does not depend on the order, only the name does.
    """
    first, *others = [(_holds(rules[f.name]), F.lit(f.name)) for f in order]
    cascade = F.when(*first)
    for step in others:
        cascade = cascade.when(*step)
    return cascade
