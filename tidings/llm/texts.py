"""Texts as bytes and words, and column functions over Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def lowered(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z in lower case; other letters keep their case."""
    return (text or "").encode().lower()


def words(text: bytes) -> list[bytes]:
    """Runs of bytes other than the space and the controls 0x09 to 0x0D."""
    return text.split()


def n_words(text: Column) -> Column:
    """Number of words as ``words`` finds them, as a built-in expression."""
    parts = F.split(F.coalesce(text, F.lit("")), "[ \t-\r]+")
    return F.size(F.array_remove(parts, "")).cast("long")


def text_function(result: str, kind: pa.DataType, prepare: Callable[[], Callable]) -> Callable[..., Column]:
    """A column function that applies a Python function to each text.

    ``prepare`` runs once per task and returns the function from a text (or
    None) to a value of the Arrow type ``kind``; ``result`` is the same type
    in Spark's notation. The function is marked nondeterministic so that a
    filter on its result doesn't make Spark evaluate it a second time.
    """
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = prepare()
        for batch in batches:
            yield pa.array([function(text.as_py()) for text in batch], type=kind)

    return F.arrow_udf(apply, result).asNondeterministic()
