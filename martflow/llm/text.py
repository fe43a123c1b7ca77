"""Words, case folding and hash folds shared by the text operators.

A word is a run of characters other than the space and the ASCII controls
tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def id_fold(row_id: Column, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds``; -1 for a null id."""
    return F.coalesce(F.crc32(row_id.cast("string")) % folds, F.lit(-1)).cast("int")
