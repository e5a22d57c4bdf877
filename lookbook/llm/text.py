"""Words and letters of a text column, as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII white space that separates words; every other character is part of a word.
SPACE = r"[\x20\x09-\x0D]"
FILLED = r"[^\x20\x09-\x0D]"
WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of ``text`` in order; an empty array for an empty text."""
    inner = F.btrim(text, F.lit(WHITE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, f"{SPACE}+"))


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character unchanged."""
    return F.translate(text, UPPER, LOWER)
