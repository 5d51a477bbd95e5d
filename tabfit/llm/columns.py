"""Column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The white space that separates words: space, tab, line feed, vertical tab,
# form feed and carriage return. Other Unicode spaces belong to words.
WORD_BREAKS = " \t\n\x0b\x0c\r"


def nested(df: DataFrame, name: str = "row") -> Column:
    """All columns of ``df`` as one struct, so working columns beside it can
    have any name; ``select("row.*")`` brings the input columns back."""
    return F.struct(*[F.col(quoted(c)) for c in df.columns]).alias(name)


def quoted(name: str) -> str:
    """``name`` as one column reference, dots and backticks included."""
    return "`" + name.replace("`", "``") + "`"


def split_words(text: Column) -> Column:
    """The words of ``text``: maximal runs of characters other than the six
    in ``WORD_BREAKS``."""
    return F.array_remove(F.split(text, f"[{WORD_BREAKS}]+"), "")
