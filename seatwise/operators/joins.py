"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from seatwise.session import ensure_checkpoint_dir

# Lookup and key tables up to this many rows are shipped to every task;
# larger ones are joined by shuffling both sides on the keys.
BROADCAST_MAX_ROWS = 2_000_000


def sized_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The side is checkpointed before counting, so the count and the join read
    the same rows, and the next call sees files that have landed since.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    return F.broadcast(df) if df.count() <= max_rows else df


def semi_join(df: DataFrame, keys: DataFrame, on, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    return df.join(sized_side(keys, max_rows), on, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, on, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    return df.join(sized_side(keys, max_rows), on, "left_anti")
