"""One name per device: finds names that are misspellings of one another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.operators.components import smallest_reachable
from outlay.session import stored


def repaired_device_names(proposals: DataFrame, least_letters: int = 5) -> DataFrame:
    """Every distinct device name with its number of proposals and the name its device usually has.

    Names are alike if their words are equal, whatever the case, or if one word differs by a
    single slip: a character too many, missing or wrong, or two neighbours swapped.  That
    word's longer form has at least ``least_letters`` characters and neither form a digit, since model
    numbers and short suffixes tell devices apart.  Alike names are one device, also through
    other names.  The usual name is that of most proposals, ties going to the first by code point.
    """
    names = proposals.where("device_name is not null").groupBy("device_name").agg(F.count("*").alias("proposals"))
    words = F.filter(F.split(F.lower("device_name"), r"(?U)\s+"), lambda word: word != "")
    names = stored(names.withColumn("_words", F.array_join(words, " ")), "device-names")
    linked = smallest_reachable(slips(names.select("_words").distinct(), least_letters), "one", "other")
    devices = names.join(linked, names["_words"] == linked["id"], "left").withColumn("_device", F.coalesce("component", "_words"))
    devices = stored(devices.select("device_name", "proposals", "_device"), "device-names")
    usual = devices.groupBy("_device").agg(F.min_by("device_name", F.struct(-F.col("proposals"), "device_name")).alias("standard_name"))
    return devices.join(usual, "_device").select("device_name", "proposals", "standard_name")


def slips(names: DataFrame, least_letters: int) -> DataFrame:
    """Pairs of names (``one``, ``other``) in which one word differs by a single slip.

    Two words a slip apart become equal once at most one character is taken out of
    each, so names meet only under what is left of a word and the words around it.
    """
    words = F.split("_words", " ")
    word = F.col("_word")
    spread = names.select("_words", words.alias("_all"), F.posexplode(words).alias("_at", "_word"))
    spread = spread.where((F.length(word) >= least_letters - 1) & ~word.rlike(r"\p{Nd}"))
    around = F.array_join(F.transform("_all", lambda w, i: F.when(i == F.col("_at"), F.lit("\t")).otherwise(w)), " ")
    shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    keyed = spread.select("_words", "_word", around.alias("_around"), F.explode(F.array_distinct(F.array_append(shorter, word))).alias("_left"))
    a, b = keyed.alias("a"), keyed.alias("b")
    met = a.join(b, (F.col("a._around") == F.col("b._around")) & (F.col("a._left") == F.col("b._left")) & (F.col("a._word") < F.col("b._word")))
    one, other = F.col("a._word"), F.col("b._word")
    alike = (F.levenshtein(one, other) == 1) | swapped(one, other)
    long_enough = F.greatest(F.length(one), F.length(other)) >= least_letters
    return met.where(long_enough & alike).select(F.col("a._words").alias("one"), F.col("b._words").alias("other")).distinct()


def swapped(one: Column, other: Column) -> Column:
    """Whether two neighbouring characters changed places."""

    def with_swap(i: Column) -> Column:
        return F.concat(F.substring(one, F.lit(1), i - 1), F.substring(one, i + 1, F.lit(1)), F.substring(one, i, F.lit(1)), F.substring(one, i + 2, F.length(one)))

    places = F.sequence(F.lit(1), F.length(one) - 1)
    return (F.length(one) == F.length(other)) & (F.length(one) > 1) & F.exists(places, lambda i: with_swap(i) == other)
