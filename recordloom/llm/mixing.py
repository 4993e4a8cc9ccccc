"""Mixing sources to target weights.

A source's share of all tokens is raised to an exponent between 0 and 1, which favours
small sources, and the shares are normalised again. Bisection finds the exponent that
meets a target entropy or a limit on how often a document may be repeated. Each source is
split into blocks of documents. The stream takes a source's blocks in a new pseudo-random
order for every pass, until the source's token budget is spent.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 256
_UNIT = float(1 << 31)


def bisect(holds: Callable[[float], bool], low: float = 0.0, high: float = 1.0) -> float:
    """The smallest exponent for which `holds`, which must be true at `high` and from some point on."""
    if holds(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def temperature_weights(tokens: dict, max_repeats: float | None = None, entropy: float | None = None) -> tuple[float, dict]:
    """Exponent and normalised weight of each source.

    `max_repeats` limits how many passes any source gets when the one with the fewest gets
    one. `entropy` is the largest entropy of the weights, as a share of the even mixture's.
    The smallest exponent that keeps within the given limits is taken.
    """
    counts = {source: n for source, n in tokens.items() if n > 0}
    total = sum(counts.values())

    def weights(exponent: float) -> dict:
        raised = {source: (n / total) ** exponent for source, n in counts.items()}
        return {source: w / sum(raised.values()) for source, w in raised.items()}

    def holds(exponent: float) -> bool:
        found = weights(exponent)
        passes = [found[source] / n for source, n in counts.items()]
        spread = -sum(w * math.log(w) for w in found.values() if w > 0)
        return (max_repeats is None or max(passes) <= max_repeats * min(passes) * (1 + 1e-9)) and (
            entropy is None or spread <= entropy * math.log(max(2, len(counts))) + 1e-12
        )

    if not counts:
        return 1.0, {}
    exponent = bisect(holds)
    return exponent, weights(exponent)


def mix(
    docs: DataFrame,
    max_repeats: float | None = 2.0,
    entropy: float | None = None,
    budget: int | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The documents of the mixture, one row for each time that one is used.

    Adds n_tokens (words of the text), pass_no (from 0), block and position. Rows in the
    order of position, from 0 to 1, form the stream, any long stretch of which holds the
    sources by their weights. `budget` is the number of tokens to draw; by default, so
    many that every document is used at least once. Each source's tokens are within half
    a block of its share of the budget; a block is about 1/256 of a source. A null source
    is a source of its own. Documents without words cost nothing and are kept once.
    Repeated rows are used each. Only one total per source reaches the driver. Columns
    already named like the new ones are replaced.
    """
    spark = docs.sparkSession
    new = ["n_tokens", "pass_no", "block", "position"]
    docs = docs.drop(*new)
    block = F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(BLOCKS)).cast("int")
    words = F.coalesce(F.regexp_count(text_column, F.lit(r"\S+")), F.lit(0)).cast("long")
    sized = docs.withColumn("n_tokens", words).withColumn("block", block)
    blocks = sized.groupBy(F.col(source_column).alias("source"), "block").agg(F.sum("n_tokens").alias("n")).checkpoint()

    tokens = {row["source"]: row["n"] for row in blocks.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    _, weights = temperature_weights(tokens, max_repeats, entropy)
    drawn = budget if budget is not None else max((tokens[s] / w for s, w in weights.items()), default=0)
    quotas = [(s, float(weights[s] * drawn / n) if n else 1.0) for s, n in tokens.items()]
    passes = spark.createDataFrame(quotas, f"source {dict(docs.dtypes)[source_column]}, passes double")

    # In the last, partial pass a source's blocks are taken in their order up to its quota.
    same = lambda left, right: left.eqNullSafe(right)
    last = F.floor("passes").cast("int")
    tries = blocks.join(passes.withColumnRenamed("source", "_s"), same(F.col("source"), F.col("_s"))).drop("_s").withColumn("turn", turn(F.col("source"), last, F.col("block"), seed))
    so_far = F.sum("n").over(Window.partitionBy("source").orderBy("turn", "block"))
    left = (F.col("passes") - last) * F.sum("n").over(Window.partitionBy("source"))
    taken = F.when((so_far - F.col("n") / 2 < left) & (left > 0), F.col("turn"))
    limits = tries.withColumn("taken", taken).groupBy("source", "passes").agg(F.max("taken").alias("limit")).collect()
    plan = spark.createDataFrame(
        [(r["source"], r["passes"], -1.0 if r["limit"] is None else r["limit"]) for r in limits],
        f"_source {dict(docs.dtypes)[source_column]}, _passes double, _limit double",
    )

    used = sized.join(plan, same(F.col(source_column), F.col("_source")))
    whole = F.floor("_passes").cast("int")
    extra = (turn(F.col(source_column), whole, F.col("block"), seed) <= F.col("_limit")) & (F.col("n_tokens") > 0)
    times = F.when(F.col("n_tokens") == 0, F.lit(1)).otherwise(whole + extra.cast("int"))
    numbered = used.withColumn("_times", times).filter("_times > 0").withColumn("pass_no", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
    place = (F.col("pass_no") + turn(F.col(source_column), F.col("pass_no"), F.col("block"), seed)) / F.greatest("_passes", F.lit(1e-9))
    return numbered.withColumn("position", F.least(place, F.lit(1.0))).select(*docs.columns, *new)


def turn(source: Column, pass_no: Column, block: Column, seed: int) -> Column:
    """When a source's block is due within a pass, from 0 to 1: another order for every pass."""
    return F.pmod(F.xxhash64(F.lit(seed + 1), source, pass_no, block), F.lit(1 << 31)) / F.lit(_UNIT)
