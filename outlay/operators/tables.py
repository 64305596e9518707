"""Ranking, top-n, histogram and column-naming steps.

All steps are declarative DataFrame operations; windows are always
partitioned by a grouping key so no step funnels a whole table through one task.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def rank_nulls_last(
    value: str, partition: Sequence[str], tie_name: str, descending: bool = False
) -> Column:
    """Rank within ``partition``: ties share the lowest rank of their run.

    Missing values rank after every present value and get distinct consecutive
    ranks, ordered by ``tie_name`` (code point order, missing names last).
    """
    v = F.col(value)
    order = v.desc_nulls_last() if descending else v.asc_nulls_last()
    missing_order = F.when(v.isNull(), F.col(tie_name)).asc_nulls_last()
    w = Window.partitionBy(*partition).orderBy(order, missing_order)
    return F.rank().over(w).cast("bigint")


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, position: str = "position"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n.

    ``order`` must end in a unique column so the cut is deterministic.  Spark
    plans the row-number filter as a group limit before the shuffle, so a hot
    group sends at most ``n`` rows per task across the network.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w).cast("bigint")).where(F.col(position) <= n)


def equal_width_histogram(points: DataFrame, group: Sequence[str], value: str, count: str, bins: int) -> DataFrame:
    """Equal-width bins of ``value`` per group, empty bins included.

    ``points`` holds rows of (group, value) with a multiplicity in ``count``.
    With minimum m, maximum M and width w = (M - m) / (bins - 1), bin k covers
    (m + (k - 0.5) w, m + (k + 0.5) w], so the first bin is centred on m and
    the last on M.  A constant group gives a single bin 0.  The per-group range
    is a small aggregate joined back to the points, and the bin grid is
    generated from it, so no window ever holds a whole group.
    """
    g = list(group)
    ranges = points.groupBy(*g).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi")).withColumn(
        "_w", (F.col("_hi") - F.col("_lo")) / float(bins - 1)
    )
    keyed = ranges.withColumnsRenamed({c: f"_r_{c}" for c in g})
    on = None
    for c in g:
        cond = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        on = cond if on is None else on & cond
    # The bin is the ceiling of over / (2 * range), taken from an exact remainder.
    exact = {c: F.col(c).cast("decimal(18,6)") for c in (value, "_lo", "_hi")}
    width = 2 * (exact["_hi"] - exact["_lo"])
    over = 2 * (bins - 1) * (exact[value] - exact["_lo"]) - (exact["_hi"] - exact["_lo"])
    left = F.pmod(over, width)
    raw = F.round((over - left) / width).cast("bigint") + (left > 0).cast("int")
    binned = points.join(keyed, on).select(
        *g,
        F.when(F.col("_w") > 0, F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))).otherwise(F.lit(0)).alias("bin"),
        F.col(count),
    )
    counts = binned.groupBy(*g, "bin").agg(F.sum(count).cast("bigint").alias("rows"))
    grid = ranges.select(
        *g,
        "_lo",
        "_w",
        F.explode(
            F.when(F.col("_w") > 0, F.sequence(F.lit(0), F.lit(bins - 1))).otherwise(F.array(F.lit(0)))
        ).alias("bin"),
    )
    counts = counts.withColumnsRenamed({c: f"_c_{c}" for c in g + ["bin"]})
    keys = [F.col(c).eqNullSafe(F.col(f"_c_{c}")) for c in g] + [F.col("bin") == F.col("_c_bin")]
    return grid.join(counts, keys, "left").select(
        *g,
        F.col("bin").cast("bigint").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 0.5) * F.col("_w")).alias("bin_lo"),
        (F.col("_lo") + (F.col("bin") + 0.5) * F.col("_w")).alias("bin_hi"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join ``right``'s other columns onto ``left`` by null-safe equality of ``keys``.

    Missing keys match each other, as groups do.  The right side's keys are
    renamed first, so both sides may derive from the same table.  Spark still
    plans this as an equi-join (hash or sort-merge, or broadcast when adaptive
    execution measures one side as small).
    """
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    on = F.col(keys[0]).eqNullSafe(F.col(f"_r_{keys[0]}"))
    for k in keys[1:]:
        on = on & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    return left.join(renamed, on, how).drop(*[f"_r_{k}" for k in keys])


def exact_quantiles(
    points: DataFrame, keys: Sequence[str], value: str, weight: str, fractions: Sequence[float], partitions: int | None = None
) -> DataFrame:
    """Exact quantiles of ``value`` per group, each row counting ``weight`` times.

    Returns one row per group of ``keys`` with ``quantiles``, an array in the
    order of ``fractions``.  Each quantile interpolates linearly between the
    order statistics around position ``fraction * (n - 1)``, as Spark's
    ``percentile`` does; missing values and non-positive weights are skipped.

    The points are dealt into ranges of group and value.  Weights summed per
    group and range, and added up from range to range, tell in which range each wanted rank
    lies; only those ranges are then ordered point by point.  So no task holds more than a range,
    however large a group is.  ``partitions`` is their number, by default that of
    Spark's shuffles.  ``points`` is read twice and should be stored if it is costly.
    """
    g = list(keys)
    if not g:
        raise ValueError("exact_quantiles needs at least one grouping key")
    pts = points.where(F.col(value).isNotNull() & (F.col(weight) > 0)).select(
        *g, F.col(value).cast("double").alias("_v"), F.col(weight).cast("bigint").alias("_w")
    )
    order = [*g, "_v"]
    ranged = pts.repartitionByRange(partitions, *order) if partitions else pts.repartitionByRange(*order)
    cells = ranged.withColumn("_range", F.spark_partition_id()).groupBy(*g, "_range").agg(
        F.sum("_w").alias("_held"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    group = Window.partitionBy(*g)
    before = F.coalesce(F.sum("_held").over(group.orderBy("_lo").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cells = cells.withColumns({"_before": before, "_n": F.sum("_held").over(group)})

    def position(fraction: float) -> Column:
        return F.lit(float(fraction)) * (F.col("_n") - 1).cast("double")

    ranks = F.array_distinct(F.array(*[side(position(f)) for f in fractions for side in (F.floor, F.ceil)]))
    inside = F.filter(ranks, lambda r: (r >= F.col("_before")) & (r < F.col("_before") + F.col("_held")))
    wanted = cells.select(*g, "_n", "_before", "_lo", "_hi", F.explode(inside).alias("_rank"))

    near = null_safe_join(pts, wanted, g, "inner").where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
    running = Window.partitionBy(*g, "_rank").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up_to = F.col("_before") + F.sum("_w").over(running)
    hits = near.withColumn("_up_to", up_to).where((F.col("_rank") < F.col("_up_to")) & (F.col("_rank") >= F.col("_up_to") - F.col("_w")))
    found = hits.groupBy(*g).agg(F.first("_n").alias("_n"), F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_at"))

    def quantile(fraction: float) -> Column:
        place = position(fraction)
        low, high = F.element_at("_at", F.floor(place)), F.element_at("_at", F.ceil(place))
        between = (F.ceil(place) - place) * low + (place - F.floor(place)) * high
        return F.when(F.floor(place) == F.ceil(place), low).otherwise(between)

    return found.select(*g, F.array(*map(quantile, fractions)).alias("quantiles"))


def repeated_rows(df: DataFrame, id_column: str, ignore: Sequence[str] = ()) -> DataFrame:
    """Rows equal to a row with a smaller ``id_column`` in every column but ``ignore``.

    Returns those rows with ``first_<id_column>`` (the smallest id of the copy
    group) and ``copies`` (the group's size); the first copy is not returned.
    Missing values match each other.  Copy groups are aggregated map-side and
    joined back null-safely instead of windowed, so a group of copies holding
    a large share of all rows is never one task's work: adaptive execution
    splits its partition on the join.
    """
    content = [c for c in df.columns if c != id_column and c not in ignore]
    first = f"first_{id_column}"
    groups = (
        df.groupBy(*content)
        .agg(F.min(id_column).alias(first), F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") > 1)
    )
    return null_safe_join(df, groups, content, "inner").where(F.col(id_column) != F.col(first))


def map_columns(
    df: DataFrame,
    fn: Callable[[Column], Column],
    *,
    columns: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    prefix: str | None = None,
    types: tuple[type[DataType], ...] | None = None,
) -> DataFrame:
    """Replace each chosen column ``c`` by ``fn(col(c))`` in one projection.

    Columns are chosen on ``df.schema``: ``columns`` (default: all), minus
    ``exclude``, narrowed to names starting with ``prefix`` and to data types
    that are instances of ``types``.  Column order and names are kept.
    """
    chosen = set(columns) if columns is not None else None
    picked = {
        f.name: fn(F.col(f.name))
        for f in df.schema.fields
        if (chosen is None or f.name in chosen)
        and f.name not in exclude
        and (prefix is None or f.name.startswith(prefix))
        and (types is None or isinstance(f.dataType, types))
    }
    return df.withColumns(picked) if picked else df


# Latin letters that have no accent to take off, and their usual ASCII spelling.
PLAIN_LETTERS = str.maketrans(
    {"ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ø": "o", "Ø": "O", "ł": "l", "Ł": "L", "đ": "d", "Đ": "D", "ð": "d", "Ð": "D", "þ": "th", "Þ": "Th", "ı": "i"}
)


def _ascii_fold(text: str) -> str:
    """Text with accents taken off; characters without an ASCII form stay."""
    apart = unicodedata.normalize("NFKD", text.translate(PLAIN_LETTERS))
    return "".join(c for c in apart if not unicodedata.combining(c))


def clean_name(raw: str) -> str:
    """snake_case form of one header: ASCII, lower case, runs of other characters as '_'."""
    name = re.sub(r"[^a-z0-9]+", "_", _ascii_fold(raw).lower()).strip("_")
    if not name or name[0].isdigit():
        name = "x" + name
    return name


def unique_names(names: Sequence[str]) -> list[str]:
    """Names with ``_2``, ``_3`` and so on after repeated ones, in order of appearance.

    A name made so can equal another one, so this goes on until all differ:
    ``rent, rent, rent_2`` becomes ``rent, rent_2, rent_2_2``.
    """
    out = list(names)
    while len(set(out)) < len(out):
        seen: Counter[str] = Counter()
        for i, name in enumerate(out):
            seen[name] += 1
            if seen[name] > 1:
                out[i] = f"{name}_{seen[name]}"
    return out


def clean_names(df: DataFrame) -> DataFrame:
    """Rename every column to a unique snake_case name."""
    return df.toDF(*unique_names([clean_name(c) for c in df.columns]))


# Words that stay in lower case inside a title, unless they open it: articles,
# coordinating conjunctions, and prepositions of up to four letters.
SMALL_WORDS = frozenset(
    "a an the and but for nor or so yet as at by from in into of off on onto out over per to up upon via with".split()
)


def title_name(name: str) -> str:
    """Report title: underscores become spaces, words capitalised except small ones."""
    words = name.replace("_", " ").split(" ")
    out = []
    for i, word in enumerate(words):
        if i > 0 and word.lower() in SMALL_WORDS:
            out.append(word.lower())
        else:
            out.append(word[:1].upper() + word[1:])
    return " ".join(out)


def title_names(df: DataFrame) -> DataFrame:
    """Rename every column for display with :func:`title_name`."""
    return df.toDF(*[title_name(c) for c in df.columns])
