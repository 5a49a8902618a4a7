"""Column expressions for tokenising and cleaning text.

All of these are built-in Spark SQL expressions, so they run inside the JVM
with no Python worker.  Word characters are Unicode letters, Unicode digits
and the underscore, which keeps accented words whole in every language.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHAR = r"[\p{L}\p{N}_]"
NON_WORD_CHAR = r"[^\p{L}\p{N}_]"

# The twenty most common English function words, used as the stop list.
STOP_WORDS = (
    "the of and to a in is it that for on was with as be at by this have from"
).split()


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_runs(c: str | Column, min_len: int = 1) -> Column:
    """Lower-cased maximal runs of word characters, in order, repeats kept."""
    pattern = WORD_CHAR + ("+" if min_len <= 1 else "{%d,}" % min_len)
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(pattern), 0)


def letter_runs(c: str | Column) -> Column:
    """Lower-cased maximal runs of Unicode letters."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(r"\p{L}+"), 0)


def raw_pieces(c: str | Column) -> Column:
    """Split at every single non-word character; case and empty pieces kept."""
    return F.split(_col(c), NON_WORD_CHAR, -1)


def whitespace_tokens(c: str | Column) -> Column:
    """Non-empty white-space separated pieces of the text."""
    return F.filter(F.split(_col(c), r"\s+", -1), lambda t: t != "")


def map_literal(mapping: Mapping[str, object]) -> Column:
    """A small, fixed lookup table as a literal map expression."""
    items: list[Column] = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def array_literal(values: Iterable[object]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def array_mean(arr: Column) -> Column:
    """Mean of a numeric array; null for an empty or null array."""
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(arr) > 0, total / F.size(arr))
