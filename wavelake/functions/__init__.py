"""Column expressions used across the jobs. All are native Spark expressions,
so they run inside whole-stage code generation with no Python worker."""

from wavelake.functions.recode import decode, label_codes, recode_two_columns, recode_yes_no
from wavelake.functions.keys import packed_key, position_key, row_key
from wavelake.functions.text import is_integer_token, parse_integer, repair_sa_text, unquote

__all__ = [
    "decode", "label_codes", "recode_two_columns", "recode_yes_no",
    "packed_key", "position_key", "row_key",
    "is_integer_token", "parse_integer", "repair_sa_text", "unquote",
]
