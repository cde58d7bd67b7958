"""Column expressions on words that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters between words: space, and tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for each row.

    Inside another array function a column expression would run for every element.
    """
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text; none if it is null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def count_of(text: Column, characters: str) -> Column:
    """How many of the characters of ``text`` are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))
