"""Sharding documents along a Hilbert curve over their metadata.

Each metadata column is quantised into the same number of ranges, and the cells
of that grid are put in the order of a Hilbert curve, whose neighbours agree in
nearly all columns.  Cutting the order into runs gives shards that each span few
values of every column, so readers skip most files whichever column they filter
on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.session import materialize

_RUNS = 4096  # parts the whole order is numbered in


def hilbert_index(cell: Column, dimensions: int, bits: int) -> Column:
    """Position on the curve of a cell, an array of ``dimensions`` whole numbers of ``bits`` bits.

    The coordinates are turned bit by bit from the top into those of the
    transposed curve index, Gray-coded, and their bits interleaved.
    """
    def fold(start: Column, steps: list[tuple[int, ...]], step) -> Column:
        return F.aggregate(F.array(*(F.array(*map(F.lit, s)) for s in steps)), start, step) if steps else start

    def turn(x: Column, step: Column) -> Column:
        bit, axis = step[0], step[1]
        low = bit - 1
        swap = F.get(x, F.lit(0)).bitwiseXOR(F.get(x, axis)).bitwiseAND(low)
        inverted = F.transform(x, lambda v, k: F.when(k == 0, v.bitwiseXOR(low)).otherwise(v))
        swapped = F.transform(x, lambda v, k: F.when((k == 0) | (k == axis), v.bitwiseXOR(swap)).otherwise(v))
        # Axis 0 never swaps with itself: its exchange is zero.
        return F.when(F.get(x, axis).bitwiseAND(bit) != 0, inverted).otherwise(swapped)

    def gray(x: Column, step: Column) -> Column:
        before = F.get(x, step[0] - 1)
        return F.transform(x, lambda v, k: F.when(k == step[0], v.bitwiseXOR(before)).otherwise(v))

    levels = [1 << b for b in range(bits - 1, 0, -1)]
    x = fold(cell, [(b, axis) for b in levels for axis in range(dimensions)], turn)
    x = fold(x, [(axis,) for axis in range(1, dimensions)], gray)
    last = lambda v: F.element_at(v, -1)
    mask = lambda v: fold(F.lit(0), [(b,) for b in levels],
                          lambda t, s: F.when(last(v).bitwiseAND(s[0]) != 0, t.bitwiseXOR(s[0] - 1)).otherwise(t))
    x = F.transform(F.array(F.struct(x.alias("x"), mask(x).alias("mask"))),
                    lambda s: F.transform(s["x"], lambda v: v.bitwiseXOR(s["mask"])))[0]
    return fold(F.lit(0).cast("long"), [(1 << b, axis) for b in range(bits - 1, -1, -1) for axis in range(dimensions)],
                lambda t, s: t * 2 + F.when(F.get(x, s[1]).bitwiseAND(s[0]) != 0, 1).otherwise(0))


def _number_bounds(docs: DataFrame, columns: list[str], cuts: int) -> dict[str, list]:
    """Quantiles of number columns, null below everything."""
    if not columns:
        return {}
    shares = [k / cuts for k in range(1, cuts)]
    found = docs.agg(*(F.percentile_approx(_number(c), shares, 10_000).alias(f"c{k}") for k, c in enumerate(columns))).first()
    return {c: sorted(set(found[k] or [])) for k, c in enumerate(columns)}


def _number(column: str) -> Column:
    return F.coalesce(F.col(column).cast("double"), F.lit(float("-inf")))


def _string_bounds(docs: DataFrame, column: str, cuts: int) -> list[str | None]:
    """Quantiles of a string column by the ranks of its whole values, null first.

    The distinct values are sorted in ranges, so that no task has to hold them all.
    """
    value = F.col(column).alias("value")
    counts = docs.groupBy(value).agg(F.count("*").alias("rows")).repartitionByRange(F.col("value").asc_nulls_first())
    # Written once: the ranges are drawn from a sample and must not change between the two reads.
    counts = materialize(docs.sparkSession, counts.withColumn("range", F.spark_partition_id()), "values")
    ranges = counts.groupBy("range").agg(F.sum("rows").alias("all"))
    ranges = ranges.select("range", (F.sum("all").over(Window.orderBy("range")) - F.col("all")).alias("before"),
                           F.sum("all").over(Window.partitionBy()).alias("all"))
    upto = F.col("before") + F.sum("rows").over(Window.partitionBy("range").orderBy(F.col("value").asc_nulls_first()))
    ranked = counts.join(F.broadcast(ranges), "range").select("value", "rows", "all", upto.alias("upto"))
    # A value is a bound if a multiple of 1 / cuts of all rows lies within its own rows.
    reached = lambda rows: F.floor(rows * cuts / F.col("all"))
    bounds = ranked.where((reached(F.col("upto")) > reached(F.col("upto") - F.col("rows"))) & (F.col("upto") < F.col("all")))
    return [r.value for r in bounds.select("value").collect()]


def hilbert_shards(docs: DataFrame, dimensions: list[str], shards: int, bits: int = 5, id: str = "doc_id") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard); shard sizes differ by one row at most.

    The ``dimensions`` are number or string columns, cut at their
    quantiles into ``2 ** bits`` ranges.  Null counts as the smallest value.  Rows
    of one cell are ordered by id; repeated rows keep separate slots.  Existing
    columns of these two names are replaced, all others stay.

    Only counts are gathered: at most one row per grid cell, which the number of
    cells bounds whatever the data.  A cell that holds much of the table is
    numbered in parts of about a 4096th of all rows.
    """
    cuts = 1 << bits
    strings = [c for c in dimensions if docs.schema[c].dataType.typeName() == "string"]
    bounds = _number_bounds(docs, [c for c in dimensions if c not in strings], cuts)
    above = {c: [_number(c) > b for b in found] for c, found in bounds.items()}
    for c in strings:
        above[c] = [F.col(c).isNotNull() if b is None else F.coalesce(F.col(c) > b, F.lit(False)) for b in _string_bounds(docs, c, cuts)]
    quantised = [sum((a.cast("int") for a in above[c]), F.lit(0)) for c in dimensions]
    placed = docs.select(F.struct("*").alias("row"), F.col(id).alias("id"), F.array(*quantised).alias("cell"))
    cells = placed.groupBy("cell").agg(F.count("*").alias("rows"))
    curve = Window.orderBy("index")
    cells = (cells.withColumn("index", hilbert_index(F.col("cell"), len(dimensions), bits))
             .withColumn("before", F.sum("rows").over(curve) - F.col("rows"))
             .withColumn("all", F.sum("rows").over(Window.partitionBy()))
             .withColumn("parts", F.ceil(F.col("rows") * _RUNS / F.col("all"))))
    placed = placed.join(F.broadcast(cells.drop("rows")), "cell").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    # At most one row for each cell and each of the 4096 parts.
    parts = placed.groupBy("index", "part").agg(F.count("*").alias("rows"))
    skipped = F.sum("rows").over(Window.partitionBy("index").orderBy("part")) - F.col("rows")
    parts = parts.select("index", "part", skipped.alias("skip"))
    within = F.row_number().over(Window.partitionBy("index", "part").orderBy("id")) - 1
    rank = F.col("before") + F.col("skip") + F.col("within")
    shard = F.floor(F.col("rank") * shards / F.col("all"))
    placed = placed.withColumn("within", within).join(F.broadcast(parts), ["index", "part"]).withColumn("rank", rank)
    return placed.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")),
                         shard.cast("int").alias("shard"), (F.col("rank") - F.ceil(shard * F.col("all") / shards)).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, rows in slot order; Parquet's column ranges then let readers skip whole files."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
