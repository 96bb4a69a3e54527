"""Splitting text the way the line-oriented jobs expect.

Lines split on a single separator character. Trailing empty fields are dropped,
leading and inner empty fields are kept, an empty line is one empty field and a
line made only of separators has no fields. Nothing is trimmed or case-folded.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(value: Column | str, sep: str = " ") -> Column:
    """``array<string>`` of the fields of ``value`` split on the single character ``sep``."""
    if len(sep) != 1:
        raise ValueError("sep must be one character")
    value = F.col(value) if isinstance(value, str) else value
    if sep == " ":
        # rtrim removes trailing U+0020 only, which is exactly the dropped fields.
        trimmed = F.rtrim(value)
    else:
        trimmed = F.regexp_replace(value, re.escape(sep) + "+$", "")
    fields = F.split(trimmed, re.escape(sep), -1)
    no_fields = F.array().cast("array<string>")
    return F.when(value.isNull(), F.lit(None).cast("array<string>")).when(
        (value != F.lit("")) & (trimmed == F.lit("")), no_fields).otherwise(fields)


def tokens(value: Column | str) -> Column:
    """Space-separated tokens of a line."""
    return split_fields(value, " ")
