"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Default bound on the rows of a lookup that may be broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


#: Default bound on the bytes of its text and binary values.
BROADCAST_BYTE_LIMIT = 64 * 1024**2


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes of text.

    At most ``max_rows + 1`` rows are read, so this costs little even on a large input.
    """
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind in ("string", "binary")]
    size = F.sum(sum(texts, F.lit(0))) if texts else F.lit(0)
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), size).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows and
    ``max_bytes`` bytes of text.

    Past the bound the frame is returned unmarked and Spark plans a shuffle
    join (with adaptive skew handling) instead. Streams stay unmarked.
    """
    return F.broadcast(df) if not df.isStreaming and fits_broadcast(df, max_rows, max_bytes) else df
