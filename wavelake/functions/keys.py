"""Deterministic surrogate keys.

Keys must survive recomputation: a task retried after a lost executor, or a
rerun of a whole job, must hand every row the key it had before. Random UUIDs
cannot do that, so the package derives keys from data:

* :func:`row_key` hashes a row's values. It is unique for distinct rows and is
  used where rows are deduplicated before keying.
* :func:`position_key` says where a row was delivered (file and row number).
  It is unique for every delivered row, repeats included, needs no shuffle, and
  is stable for as long as the delivered files are.

Both are 32 lower-case hexadecimal digits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

NULL_MARK = "\\N"
SEPARATOR = "|"


def _encoded(df: DataFrame, name: str) -> Column:
    """A NULL-safe, unambiguous text form of one column."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, StringType):
        # Length-prefix free text so that separators inside values cannot
        # make two different rows hash alike.
        text = F.concat(F.length(c).cast("string"), F.lit(":"), c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_MARK))


def row_key(df: DataFrame, prefix: str, columns: Sequence[str]) -> Column:
    """md5 of ``prefix`` and the listed columns, NULLs marked explicitly."""
    parts = [F.lit(prefix)] + [_encoded(df, c) for c in columns]
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def packed_key(key: Column | str) -> Column:
    """A text key in fewer bytes, for comparing keys: equal exactly where the keys are equal.

    32 lower-case hexadecimal digits become 16 bytes. Any other text gets a
    tail that makes it longer than that, so the two kinds never meet.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k.rlike(r"\A[0-9a-f]{32}\z"), F.unhex(k)).otherwise(
        F.concat(F.encode(k, "UTF-8"), F.lit(bytes(17))))


FILE_DIGITS, ROW_DIGITS = 20, 12


def position_key(prefix: str, file_col: Column | str, row_col: Column | str) -> Column:
    """Digits of the md5 of ``prefix`` and a delivered file, then the row's position within it.

    Neighbouring rows get neighbouring keys. Keys of a sorted table then share
    most of their digits with the key before and compress to a few bytes, where
    a hash of each row takes at least its 16 bytes in every copy of the table.
    """
    f = F.col(file_col) if isinstance(file_col, str) else file_col
    r = F.col(row_col) if isinstance(row_col, str) else row_col
    return F.concat(F.substring(F.md5(F.concat_ws(SEPARATOR, F.lit(prefix), f)), 1, FILE_DIGITS),
                    F.lower(F.lpad(F.hex(r.cast("bigint")), ROW_DIGITS, "0")))
