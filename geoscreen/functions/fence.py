"""An optimizer fence for expensive projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged behind a generator.

    Catalyst pushes a filter through a projection by substituting the
    projected expressions into the condition, so a filter on a costly column
    evaluates it twice, and through a chain of staged projections the
    condition grows exponentially.  Filters cannot pass a generator, so the
    columns above it are computed exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
