"""Splitting text into tokens with the classic string-split contract.

``split`` keeps leading and inner empty tokens and drops trailing ones; an empty line gives
one empty token and a non-empty line made only of separators gives none. Spark's own
``split`` keeps trailing empties, so trailing separators are stripped first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column, separator: str) -> Column:
    """ARRAY<STRING> of tokens of ``line`` split on the literal ``separator``."""
    sep = re.escape(separator)
    stripped = F.regexp_replace(line, rf"(?:{sep})+\z", "")
    return (F.when(line.isNull(), F.lit(None).cast("array<string>"))
            .when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, sep, -1)))


def split_runs(text: Column, separator: str = " ") -> Column:
    """Tokens of ``text`` trimmed of white space at both ends and split on runs of ``separator``."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+\z", "")
    return F.split(trimmed, f"(?:{re.escape(separator)})+", -1)
