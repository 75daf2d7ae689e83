"""Text expressions that several operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word: a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.regexp_count(or_empty(text), F.lit(WORD)).cast("long")


def single_spaced(text: Column) -> Column:
    """Every run of ASCII white space as one space; a lone space needs no replacing."""
    return F.regexp_replace(or_empty(text), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other letter as it is."""
    return F.translate(text, UPPER, LOWER)
