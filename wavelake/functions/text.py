"""Text helpers for delivered files and damaged values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavelake.surveys import SA_DAMAGE_2017_YEAR, SA_LETTER_DAMAGE, SA_LETTER_DAMAGE_2017

INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unquote(c: Column | str) -> Column:
    """Remove one pair of surrounding double quotes."""
    return F.regexp_replace(_col(c), r'^"(.*)"$', "$1")


def is_integer_token(c: Column | str) -> Column:
    """True for an optionally signed run of digits."""
    return _col(c).rlike(INTEGER_PATTERN)


def parse_integer(c: Column | str) -> Column:
    """BIGINT of an optionally signed integer token, NULL for anything else."""
    c = _col(c)
    return F.when(is_integer_token(c), c.try_cast("bigint"))


def repair_sa_text(c: Column | str, year: Column | str | None = None) -> Column:
    """Undo the letter-code damage of SA deliveries.

    ``_1``, ``_2`` and ``_3`` become M, R and D. ``_5`` becomes N in the 2017
    wave only; without a ``year`` it is repaired everywhere, which is the same
    on delivered data because only 2017 carries it. NULL stays NULL.
    """
    out = _col(c)
    for letter, code in SA_LETTER_DAMAGE:
        out = F.replace(out, F.lit(code), F.lit(letter))
    for letter, code in SA_LETTER_DAMAGE_2017:
        repaired = F.replace(out, F.lit(code), F.lit(letter))
        if year is None:
            out = repaired
        else:
            out = F.when(_col(year) == SA_DAMAGE_2017_YEAR, repaired).otherwise(out)
    return out
