"""Recodes and codebooks as ``CASE WHEN`` expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode_yes_no(c: Column | str) -> Column:
    """1 -> 'Yes', 0 -> 'No', anything else (other codes, NULL) -> NULL."""
    c = _col(c)
    return F.when(c == 1, F.lit("Yes")).when(c == 0, F.lit("No"))


def recode_two_columns(yes_source: Column | str, no_source: Column | str) -> Column:
    """'Yes' where ``yes_source`` is 1, else 'No' where ``no_source`` is 0, else NULL."""
    return F.when(_col(yes_source) == 1, F.lit("Yes")).when(_col(no_source) == 0, F.lit("No"))


def decode(c: Column | str, codebook: Mapping[int, str]) -> Column:
    """Relabel listed codes; any other code passes through as its decimal digits.

    NULL stays NULL. The result is always a string, so ANSI mode never has to
    cast a label back to a number.
    """
    c = _col(c)
    out = None
    for code, label in codebook.items():
        out = (F.when(c == code, F.lit(label)) if out is None
               else out.when(c == code, F.lit(label)))
    fallback = c.cast("string")
    return fallback if out is None else out.otherwise(fallback)


def label_codes(c: Column | str, labels: Mapping[int, str]) -> Column:
    """Same as :func:`decode`; named for labelling category codes."""
    return decode(c, labels)
