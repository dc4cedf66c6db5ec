"""Small shared plan helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.session import materialize

_ONE = "__one"


def attach_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row.

    ``totals`` is a global aggregate, so it has exactly one row; it is
    broadcast and equi-joined on a constant key (a broadcast hash join, not a
    nested-loop product).
    """
    left = rows.withColumn(_ONE, F.lit(1))
    right = F.broadcast(totals.withColumn(_ONE, F.lit(1)))
    return left.join(right, _ONE, "inner").drop(_ONE)


BROADCAST_ROWS_CONF = "mandiflow.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_limit(spark) -> int:
    try:
        return int(spark.conf.get(BROADCAST_ROWS_CONF))
    except Exception:
        return DEFAULT_BROADCAST_ROWS


def sized_broadcast(table: DataFrame, limit: int | None = None) -> DataFrame:
    """Broadcast a lookup table only after checking its row count.

    Encoder maps, fences and code maps are normally small, but a cross such as
    commodity with market grows with the data.  The table is counted (it is a
    fitted, materialised map, so this is cheap); above the limit it is left to
    a shuffle join that adaptive execution can still turn into a broadcast.
    """
    limit = broadcast_limit(table.sparkSession) if limit is None else limit
    return F.broadcast(table) if table.count() <= limit else table


def feature_sizes(maps: DataFrame, feature_col: str = "feature") -> dict:
    """Row count of each feature's part of a long encoder table, in one pass."""
    return {r[feature_col]: r["count"] for r in maps.groupBy(feature_col).count().collect()}


def broadcast_if(table: DataFrame, rows: int, limit: int | None = None) -> DataFrame:
    """Broadcast ``table`` when its known row count is within the limit."""
    limit = broadcast_limit(table.sparkSession) if limit is None else limit
    return F.broadcast(table) if rows <= limit else table


def global_rank(df: DataFrame, order_col: str, rank_col: str = "rank") -> DataFrame:
    """1-based rank of every row by a unique ``order_col``, without one global window.

    Rows are range-partitioned and sorted within partitions; each row gets its
    position inside its partition from ``monotonically_increasing_id`` (the
    partition index sits in the upper bits), and a small table of per
    partition counts gives the offsets.  The numbered rows are written before
    they are counted: planned twice, the range partitioning would draw other
    bounds each time, and ranks would repeat.
    """
    spark = df.sparkSession
    parts = max(1, spark.sparkContext.defaultParallelism)
    ordered = df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col)
    mid = F.monotonically_increasing_id()
    tagged = ordered.withColumn("_mid", mid).withColumn("_pid", F.shiftright("_mid", 33)) \
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    tagged = materialize(spark, tagged.drop("_mid"), "ranked")
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min(order_col).alias("_first"))
    w = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).select("_pid", "_offset")
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, F.col("_offset") + F.col("_pos") + 1)
            .drop("_pid", "_pos", "_offset"))


# Numbers of the ordering column that one window covers at most.
BLOCK = 1 << 20


def _before(rows: DataFrame, key: str, order: str, out: str, within, of_block, across) -> DataFrame:
    blocked = rows.withColumn("_block", F.floor(F.col(order) / BLOCK))
    earlier = Window.partitionBy(key, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocked.groupBy(key, "_block").agg(of_block.alias("_total")).select(
        key, "_block", across(F.col("_total")).over(blocks).alias("_carried"))
    return blocked.withColumn(out, within.over(earlier)).join(carried, [key, "_block"], "left").drop("_block")


def sum_before(rows: DataFrame, key: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows of smaller ``order`` (0 if none).

    ``order`` is an integer that is unique within a key.  Windows cover one
    key within one block of :data:`BLOCK` numbers, and the totals of earlier
    blocks are added, so a key that holds most rows is spread over many tasks.
    Keys must not be null.
    """
    found = _before(rows, key, order, out, F.sum(value), F.sum(value), F.sum)
    return found.withColumn(out, F.coalesce(out, F.lit(0)) + F.coalesce("_carried", F.lit(0))).drop("_carried")


def last_before(rows: DataFrame, key: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the latest ``value`` that is not null among the key's rows of smaller ``order``.

    Blocks and keys are as in :func:`sum_before`; NULL where there is none.
    """
    set_at = F.when(F.col(value).isNotNull(), F.col(order))
    found = _before(rows, key, order, out, F.last(value, ignorenulls=True), F.max_by(value, set_at),
                    lambda total: F.last(total, ignorenulls=True))
    return found.withColumn(out, F.coalesce(out, "_carried")).drop("_carried")
