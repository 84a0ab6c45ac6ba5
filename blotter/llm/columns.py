"""Helpers for native column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once per row.

    An expression that a lambda refers to is otherwise worked out again for
    every element of the array that the lambda runs over.
    """
    return F.transform(F.array(value), body)[0]


def split_words(text: Column, separators: str) -> Column:
    """The non-empty pieces between runs of ``separators`` (a regular expression class); none for a null text.

    Splitting takes time in proportion to the text. Spark's functions that extract
    or count matches copy the text for each match, which long texts can't afford.
    """
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators + "+", -1), "")


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
