"""Frames that are read several times: size-checked broadcasts, and narrow tables written once."""

from __future__ import annotations

import threading
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.session import shared_dir

# Row bound under which a narrow key table (a few short columns) is broadcast.
DEFAULT_BROADCAST_ROWS = 1_000_000

_scopes = threading.local()


@contextmanager
def released_after():
    """Unpersist every frame ``broadcast_if_small`` cached inside the block when it ends.

    Jobs that consume their results inside the block (writes) use it, so repeated runs, such
    as one refresh per stream micro-batch, do not accumulate cached frames.
    """
    stack = getattr(_scopes, "stack", None)
    if stack is None:
        stack = _scopes.stack = []
    held: list[DataFrame] = []
    stack.append(held)
    try:
        yield
    finally:
        stack.pop()
        for df in held:
            df.unpersist()


def written_once(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, for results that read a narrow table several times.

    Spark deletes the files when the frame is no longer used, if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Persist ``df``, count it, and mark it for broadcast only when it has at most ``max_rows``.

    Above the bound the frame is returned unhinted, so the join falls back to a shuffle join
    (with adaptive skew handling). The count runs on the persisted frame, so the check costs
    one pass over a narrow input and is reused by the join.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    stack = getattr(_scopes, "stack", None)
    if stack:
        stack[-1].append(kept)
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    return kept
