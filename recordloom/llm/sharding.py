"""Shards cut from a Hilbert curve over several metadata columns.

Each column is quantised to a few bits by its own quantiles. The cells of the resulting
grid are put in the order of the Hilbert curve, which keeps near cells near, and the rows
in that order are cut into runs of equal count. A filter on any of the columns then
touches few shards, since each shard spans a small box of the grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordloom.llm.expressions import bind
from recordloom.llm.slices import slice_counts


def hilbert_index(cell: list[Column], bits: int) -> Column:
    """Position of a grid cell on the Hilbert curve; coordinates are longs from 0 to 2^bits - 1.

    For each bit from the highest down, and each axis, either the lower bits of the first
    axis are flipped or those of the two axes are exchanged. What is left is a Gray code
    over the axes' interleaved bits.
    """
    n = len(cell)
    steps = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("axis")) for b in range(bits - 1, 0, -1) for i in range(n)])

    def turn(axes: Column, step: Column) -> Column:
        low = (step["bit"] - 1).cast("long")
        own, first = F.get(axes, step["axis"]), F.get(axes, F.lit(0))
        is_set = own.bitwiseAND(step["bit"].cast("long")) != 0
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        return F.transform(
            axes,
            lambda x, i: F.when(is_set, F.when(i == 0, x.bitwiseXOR(low)).otherwise(x))
            .when((i == 0) | (i == step["axis"]), x.bitwiseXOR(swap))
            .otherwise(x),
        )

    def place(gray: Column) -> Column:
        last = F.element_at(gray, n)
        flips = F.transform(
            F.array(*[F.lit(1 << b) for b in range(1, bits)] or [F.lit(1)]),
            lambda bit: F.when(last.bitwiseAND(bit) != 0, bit - 1).otherwise(F.lit(0)).cast("long"),
        )
        flip = F.aggregate(flips, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x))
        order = F.array(*[F.struct(F.lit(b).alias("bit"), F.lit(i).alias("axis")) for b in reversed(range(bits)) for i in range(n)])
        digit = lambda step: F.lit(1).cast("long").bitwiseAND(shift_right(F.get(gray, step["axis"]).bitwiseXOR(flip), step["bit"]))
        return F.aggregate(order, F.lit(0).cast("long"), lambda sum_, step: sum_ * 2 + digit(step))

    turned = F.aggregate(steps, F.array(*cell), turn) if bits > 1 else F.array(*cell)
    gray = lambda axes: F.transform(
        axes, lambda _, i: F.aggregate(F.slice(axes, 1, i + 1), F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x))
    )
    return bind(bind(turned, gray), place)


def shift_right(number: Column, bits: Column) -> Column:
    return F.call_function("shiftright", number, bits)


def as_number(column: Column, kind: str) -> Column:
    """A double in the column's own order; of strings, in that of their first seven bytes."""
    if kind == "string":
        start = F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 7)), 14, "0")
        return F.conv(start, 16, 10).cast("double")
    return column.cast("double")


def shard(
    rows: DataFrame,
    dimensions: list[str],
    shards: int,
    id_column: str = "doc_id",
    bits: int = 5,
) -> DataFrame:
    """`rows` with hilbert (the cell's place on the curve), shard (from 0) and slot (gapless from 0 in its shard).

    The shards' row counts differ by one at most. Dimensions are numbers, dates or strings;
    a null stands before all values. Rows of one cell are in an order that depends on the
    id alone; rows that also agree in the id are kept, in any order. With fewer rows than
    shards some shards are empty. `rows` is read several times, so checkpoint it if it is
    costly to compute. Columns already named like the new ones are replaced.
    """
    given = rows.drop("hilbert", "shard", "slot")
    kinds = dict(given.dtypes)
    # The given columns travel as one, since their names may clash with those used here.
    rows = given.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), *[F.col(name).alias(f"dimension{i}") for i, name in enumerate(dimensions)])
    numbers = {f"number{i}": as_number(F.col(f"dimension{i}"), kinds[name]) for i, name in enumerate(dimensions)}
    levels = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = rows.select(*[c.alias(name) for name, c in numbers.items()]).approxQuantile([*numbers], levels, 0.002)

    def level(number: Column, at: list[float]) -> Column:
        passed = F.filter(F.array(*[F.lit(cut) for cut in sorted(set(at))]), lambda cut: cut <= number)
        return F.coalesce(F.when(number.isNull(), F.lit(0)).otherwise(F.size(passed)), F.lit(0)).cast("long") if at else F.lit(0).cast("long")

    cell = [level(number, at) for number, at in zip(numbers.values(), cuts)]
    placed = rows.withColumn("hilbert", hilbert_index(cell, bits))

    # Ranks without a global sort: rows are numbered within even slices of the cells, and a
    # slice starts at the number of rows in all slices before it.
    counts = slice_counts(placed, ["hilbert"])
    dealt = placed.join(counts.select("hilbert", "slices"), "hilbert").withColumn("_slice", F.pmod(F.xxhash64("id"), "slices"))
    sizes = dealt.groupBy("hilbert", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    along = Window.orderBy("hilbert", "_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_n").over(along), F.lit(0)))
    total = F.lit(counts.agg(F.sum("n")).first()[0] or 0)
    within = F.row_number().over(Window.partitionBy("hilbert", "_slice").orderBy("id"))
    rank = F.col("_start") + within - 1
    number = F.expr(f"_rank * {shards} div _total")
    return (
        dealt.join(starts, ["hilbert", "_slice"])
        .withColumn("_rank", rank)
        .withColumn("_total", total)
        .withColumn("shard", number.cast("int"))
        .withColumn("slot", F.col("_rank") - F.expr(f"(shard * _total + {shards - 1}) div {shards}"))
        .select("row.*", "hilbert", "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, rows in slot order, to a new folder."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
