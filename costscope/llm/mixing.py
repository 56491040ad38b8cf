"""Mixing of sources to target weights by temperature.

A source with share p of all words gets a weight proportional to p ** exponent:
1 keeps the natural mix, 0 makes all sources equal.  The exponent is found by
bisection, so that the weights' entropy reaches a target, unless small sources
would then be repeated too often.

Weights become documents in whole passes over a source and one part of a pass.
A source's documents are dealt to ``BLOCKS`` blocks by a hash of their id; each
pass takes the blocks in an order of its own, and the last one stops at the
block that would exceed the source's budget.  Only sums per source and block
are grouped, so a source may hold any share of the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costscope.llm.storage import stored

BLOCKS = 1024
STEPS = 20


def n_words(text: str = "text") -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S++")), F.lit(0)).cast("bigint")


def _exponent(shares: DataFrame, entropy: float, max_passes: float) -> float:
    """Smallest exponent at which the entropy is at most that share of its maximum, and no source is passed over more often."""

    def too_even(exponent: float) -> bool:
        weight = F.pow("share", F.lit(exponent))
        total, logs, sources, most, least = shares.agg(
            F.sum(weight), F.sum(weight * F.log("share")), F.count("*"), F.max(weight / F.col("share")), F.min(weight / F.col("share"))
        ).first()
        reached = math.log(total) - exponent * logs / total
        return reached > entropy * math.log(sources) + 1e-9 or most / least > max_passes

    low, high = 0.0, 1.0
    if shares.isEmpty() or not too_even(low):
        return low
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if too_even(middle) else (low, middle)
    return high


def _place(block: Column, number: Column) -> Column:
    """Place of a block in pass ``number``: another permutation of the blocks for each pass."""
    return F.pmod(block * (2 * number + 387) + number * 211, F.lit(BLOCKS))


def plan_passes(docs: DataFrame, entropy: float, max_passes: float) -> DataFrame:
    """For each source its ``weight``, whole ``passes``, and the ``places`` of blocks taken in one pass more.

    The budget is the least at which every document is used once: the source
    with the lowest weight for its size gets one pass.  A source without any
    word gets weight 0 and one pass.
    """
    sums = stored(docs.groupBy("source", F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).alias("block")).agg(F.sum(n_words()).alias("words")))
    sources = sums.groupBy("source").agg(F.sum("words").alias("source_words"))
    total = sources.agg(F.sum("source_words")).first()[0] or 1
    sources = stored(sources.withColumn("share", F.col("source_words") / total))
    shares = sources.where("share > 0")
    exponent = _exponent(shares, entropy, max_passes)
    weight = F.pow("share", F.lit(exponent))
    norm, least = shares.agg(F.sum(weight), F.min(weight / F.col("share"))).first()
    planned = sources.select(
        "source", "source_words",
        F.when(F.col("share") > 0, weight / F.lit(norm or 1.0)).otherwise(0.0).alias("weight"),
        F.when(F.col("share") > 0, weight / F.col("share") / F.lit(least or 1.0)).otherwise(1.0).alias("all_passes"),
    ).withColumn("passes", F.floor(F.col("all_passes") + 1e-9))
    budget = (F.col("all_passes") - F.col("passes")) * F.col("source_words")
    in_order = Window.partitionBy("plan.source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        sums.alias("sums").join(planned.alias("plan"), F.col("sums.source").eqNullSafe(F.col("plan.source")))
        .withColumn("place", _place(F.col("block"), F.col("passes") + 1))
        .withColumn("used", F.sum("words").over(in_order)).withColumn("fits", (budget > 0) & (F.col("used") <= budget))
        .groupBy("plan.source", "weight", "passes")
        .agg(F.coalesce(F.min(F.when(~F.col("fits"), F.col("place"))), F.lit(BLOCKS)).alias("places"))
    )
    return stored(cut)


def mix_sources(docs: DataFrame, entropy: float = 0.98, max_passes: float = 4.0) -> DataFrame:
    """Rows of ``docs`` as often as the mix uses them, with ``pass`` (from 1) and ``place``, the order within a pass.

    ``entropy`` is the target as a share of that of equal weights; ``max_passes``
    limits how often a document can be used.  ``docs`` needs doc_id, text and
    source; a null source is a source too, and columns named like the two new
    ones are replaced.  Every row is used once at least, repeated rows alike.
    """
    plan = plan_passes(docs, entropy, max_passes).select(*(F.col(x).alias(f"_{x}") for x in ("source", "passes", "places")))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS))
    last = (_place(block, F.col("_passes") + 1) < F.col("_places")).cast("bigint")
    columns = [x for x in docs.columns if x not in ("pass", "place")]
    return (
        docs.select(columns).join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .select(*columns, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_passes") + last)).alias("pass"))
        .withColumn("place", _place(block, F.col("pass")))
    )
