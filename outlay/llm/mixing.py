"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words.  Of all rates at which documents could be
taken, entropy balancing picks those that meet the targets and stay closest to
taking everything once: rates of the form exp(tilt * size), with one tilt per source,
and none above the ceiling.  The tilts solve a convex dual problem by Newton
steps, each of which needs one aggregate over all documents.  Rates are then rounded
into whole copies such that rounding errors cancel within each source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.session import stored

#: Steps after which the tilts are as close as doubles allow, even by halving alone.
NEWTON_STEPS = 100
#: Documents whose rounding errors are balanced together; a source has as many such groups as it needs.
BALANCED = 2000


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(
    documents: DataFrame, key: str, source: str, size: Column, weights: tuple[float, ...] = (1, 2, 3), ceiling: int = 3
) -> DataFrame:
    """How many copies of each document the mix takes.

    Sources in code point order, the null source last, have the ``weights`` in turn and
    share the total size by them; no target exceeds ``ceiling`` times its source's
    size, and what is over is shared again by weight.  Returns ``doc_id``, ``size``,
    ``source_size``, ``target``, ``rate``, ``copies`` and ``taken`` (copies times size), one row per input row.
    """
    sizes = stored(documents.select(documents[f"`{key}`"].alias("doc_id"), documents[f"`{source}`"].alias("source"), size.alias("size")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    turns = numbered(totals, [F.asc_nulls_last("source")]).withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("number") % len(weights) + 1).cast("int"))
    )
    turns = stored(turns, "source-weights")
    level = fill_level(turns, ceiling)
    target = F.least(F.col("weight") * level, F.col("source_size") * float(ceiling))
    tilts = solved_tilts(sizes, turns.select(F.col("source").alias("of"), "source_size", "documents", target.alias("target")), ceiling)
    group = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("documents") / BALANCED))
    rated = sizes.join(tilts, sizes["source"].eqNullSafe(tilts["of"])).withColumns({"group": group, "rate": rate(ceiling)})
    order = ["source", "group", F.desc("size"), "doc_id"]
    dealt = rated.repartition("source", "group").sortWithinPartitions(*order)
    dealt = dealt.select("doc_id", "size", "source_size", "target", "rate", F.xxhash64("source", "group").alias("group"))
    kind = dict(dealt.dtypes)["doc_id"]
    return dealt.mapInPandas(
        lambda frames: rounded(frames, ceiling),
        f"doc_id {kind}, size long, source_size long, target double, rate double, copies int, taken long",
    )


def numbered(frame: DataFrame, order: list[Column]) -> DataFrame:
    """Rows numbered from 0 in a global order, without bringing them to one task."""
    ordered = stored(frame.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "ordered")
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("rows")).select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    return ordered.withColumn("part", part).join(starts, "part").withColumn("number", F.col("first") + place).drop("part", "first", "at")


def fill_level(turns: DataFrame, ceiling: int) -> float:
    """Target per unit of weight of the sources below their ceiling.

    Each pass over the sources caps those that the present level lifts to their
    ceiling and shares the rest of the total among the others.
    """
    total, weight = turns.agg(F.sum("source_size"), F.sum("weight")).first()
    level = total / weight if total else 0.0
    while True:
        full = F.col("source_size") * float(ceiling) <= F.col("weight") * level
        capped, open_ = turns.agg(F.sum(F.when(full, F.col("source_size") * float(ceiling))), F.sum(F.when(~full, F.col("weight")))).first()
        after = (total - (capped or 0.0)) / open_ if open_ and total else level
        if after <= level * (1 + 1e-12):
            return level
        level = after


def rate(ceiling: int) -> Column:
    """How often a document is taken: its size tilts the rate exponentially, up to the ceiling."""
    return F.least(F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(50.0))), F.lit(float(ceiling)))


def solved_tilts(sizes: DataFrame, targets: DataFrame, ceiling: int, closeness: float = 1e-6) -> DataFrame:
    """``targets`` with the ``tilt`` at which each source's rates take its target.

    Each Newton step sums over all documents what the present tilts take and how that
    changes with them.  A step that would leave the stretch known to hold the answer halves
    that stretch instead.  Documents of one source and size share a rate and are counted together first.
    """
    points = stored(sizes.filter("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "source-sizes")
    least = points.groupBy(F.col("source").alias("smallest_of")).agg(F.min("size").alias("smallest"))
    # At these tilts even the smallest document is taken too rarely, or as often as the ceiling allows.
    low = F.least(F.log(F.col("target") / F.col("source_size")) / F.col("smallest"), F.lit(0.0))
    high = F.log(F.lit(float(ceiling))) / F.col("smallest")
    start = F.when(F.col("target") < F.col("source_size") * float(ceiling), 0.0).otherwise(high)
    first = {"tilt": start, "low": low, "high": high}
    state = targets.join(least, targets["of"].eqNullSafe(least["smallest_of"]), "left").select(
        *targets.columns, *(F.coalesce(value, F.lit(0.0)).alias(name) for name, value in first.items())
    )
    taken = F.col("n") * F.col("size") * rate(ceiling)
    for _ in range(NEWTON_STEPS):
        rows = points.join(state.select("of", "tilt"), points["source"].eqNullSafe(state["of"]))
        slope = F.when(rate(ceiling) < ceiling, taken * F.col("size")).otherwise(0.0)
        sums = rows.groupBy(F.col("source").alias("summed")).agg(F.sum(taken).alias("taken"), F.sum(slope).alias("slope"))
        state = stored(state.join(sums, state["of"].eqNullSafe(sums["summed"]), "left").withColumn("over", F.col("taken") - F.col("target")), "source-tilts")
        if not state.agg(F.max(F.abs(F.col("over")) > closeness * F.col("target"))).first()[0]:
            return state.select(*targets.columns, "tilt")
        low, high = F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low")), F.when(F.col("over") > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide("over", "slope")
        tilt = F.when(F.col("over") == 0, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        state = state.select(*targets.columns, F.coalesce(tilt, F.lit(0.0)).alias("tilt"), low.alias("low"), high.alias("high"))
    return state.select(*targets.columns, "tilt")


def rounded(frames: Iterator[pd.DataFrame], ceiling: int) -> Iterator[pd.DataFrame]:
    """Whole copies from rates; each rounding error is passed to the next smaller document of the group."""
    group, over = None, 0.0
    for frame in frames:
        copies = []
        for now, size, rate in zip(frame["group"], frame["size"], frame["rate"], strict=True):
            if now != group:
                group, over = now, 0.0
            wanted = rate * size + over
            taken = min(ceiling, max(0, round(wanted / size))) if size else round(rate)
            over = wanted - taken * size
            copies.append(taken)
        out = frame[["doc_id", "size", "source_size", "target", "rate"]].assign(copies=np.array(copies, np.int32))
        yield out.assign(taken=out["copies"].astype("int64") * out["size"])
