"""Grid cells and the join of a large side against a small indexed side.

Every spatial join here is an equi-join on integer cell keys.  The large side
(sites) keeps one cell per row and is never exploded; the small side (layers
of substations or polygons) is exploded over the cells it can reach.

``join_small`` broadcasts the small side only after measuring it against a
limit of rows and one of bytes.  Past either it falls back to a shuffle join in which the small
side is replicated over ``salt`` buckets and each large row picks one bucket
from a hash of its key, so a hot cell holding a large share of the rows is
spread over ``salt`` tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoscreen.session import cut_lineage

BROADCAST_MAX_ROWS_CONF = "spark.geoscreen.broadcastMaxRows"
BROADCAST_MAX_BYTES_CONF = "spark.geoscreen.broadcastMaxBytes"
SALT_CONF = "spark.geoscreen.skewSalt"
DEFAULT_BROADCAST_MAX_ROWS = 4_000_000
#: As Spark sizes a stored table: bytes on disk, which grow a few times in memory.
DEFAULT_BROADCAST_MAX_BYTES = 128 << 20
DEFAULT_SALT = 16

_SALT = "__salt"


def cell_of(c: Column, size: float) -> Column:
    return F.floor(c / F.lit(size)).cast("long")


def cell_range(lo: Column, hi: Column, size: float) -> Column:
    """Array of every cell index from the cell of ``lo`` to the cell of ``hi``."""
    a = cell_of(lo, size)
    b = cell_of(hi, size)
    return F.when(b >= a, F.sequence(a, b)).otherwise(F.array(a))


def _conf_int(df: DataFrame, key: str, default: int) -> int:
    value = df.sparkSession.conf.get(key, None)
    return int(value) if value else default


def small_enough(df: DataFrame, max_rows: int | None = None) -> bool:
    """Measure ``df`` (a small indexed side, stored by ``keep_small``) against the broadcast limits."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size > _conf_int(df, BROADCAST_MAX_BYTES_CONF, DEFAULT_BROADCAST_MAX_BYTES):
        return False
    limit = max_rows if max_rows is not None else _conf_int(df, BROADCAST_MAX_ROWS_CONF, DEFAULT_BROADCAST_MAX_ROWS)
    return df.limit(limit + 1).count() <= limit


def keep_small(df: DataFrame) -> DataFrame:
    """Materialise an index side between its size check and its joins.

    It isn't persisted: Spark would find the persisted rows again by the path
    they were read from, and answer later calls from files that have changed.
    """
    return cut_lineage(df, "index")


def join_small(big: DataFrame, small: DataFrame, keys: list[str], salt_key: str,
               how: str = "inner", condition=None, broadcast: bool | None = None,
               salt: int | None = None) -> DataFrame:
    """Join the large ``big`` to the indexed ``small`` on ``keys`` (+ ``condition``).

    ``condition`` is a function of (big, small) returning a Column evaluated
    inside the join.  ``salt_key`` names a column of ``big`` hashed to pick
    the salt bucket on the shuffle path.
    """
    if broadcast is None:
        broadcast = small_enough(small)
    if broadcast:
        b, s = big.alias("b"), F.broadcast(small).alias("s")
        cond = [F.col(f"b.{k}") == F.col(f"s.{k}") for k in keys]
    else:
        n = salt if salt is not None else _conf_int(big, SALT_CONF, DEFAULT_SALT)
        b = big.withColumn(_SALT, F.pmod(F.xxhash64(F.col(salt_key)), F.lit(n))).alias("b")
        s = small.withColumn(_SALT, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))).alias("s")
        cond = [F.col(f"b.{k}") == F.col(f"s.{k}") for k in keys + [_SALT]]
    if condition is not None:
        cond.append(condition(F.col, "b.", "s."))
    joined = b.join(s, on=cond, how=how)
    big_cols = [F.col(f"b.{c}") for c in big.columns]
    small_cols = [F.col(f"s.{c}") for c in small.columns if c not in keys and c not in big.columns]
    return joined.select(*big_cols, *small_cols)
