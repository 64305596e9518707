"""Secret scan with corpus-wide ownership frequency.

Patterns find candidates in every text.  A credential that stands in the texts of
many owners or in many repositories is an example that people copy; one that few
have is likely live.  Only SQL functions are used, so all work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.session import stored

#: Kind, pattern, group holding the secret itself, and its least length. Matches of a kind don't overlap.
BASE_PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Further candidates, reported only where they are specific to few owners: tokens with a
#: vendor's prefix, and long runs that mix both cases with digits.
FURTHER_PATTERNS = [
    ("vendor", r"\b(?:gh[opsur]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{16,}", 0, 20),
    ("mixed", r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{32,}", 0, 32),
]
PATTERNS = BASE_PATTERNS + FURTHER_PATTERNS


def find_secrets(
    documents: DataFrame, key: str, text: str, owner: str, repository: str | None = None, copied_owners: int = 3, copied_repositories: int = 10
) -> DataFrame:
    """Secrets of every text with how widely each is copied, one row per input row.

    Returns ``doc_id``, ``text_hash`` and ``secrets``: an array, by start, of ``start``
    and ``end`` (code points, end exclusive), ``kind``, ``owners`` and ``repositories``
    (how many distinct ones have the same secret) and ``live``.  A secret of at least
    ``copied_owners`` owners or ``copied_repositories`` repositories is a copied example and not live; further kinds are
    listed only if live.  Without ``repository`` each document counts as one.  Null texts are empty,
    and null owners count as one owner.
    """
    body = F.coalesce(documents[f"`{text}`"], F.lit(""))
    scanned = documents.select(
        F.monotonically_increasing_id().alias("row"),
        documents[f"`{key}`"].alias("doc_id"),
        F.xxhash64(body).alias("text_hash"),
        documents[f"`{owner}`"].cast("string").alias("owner"),
        documents[f"`{repository or key}`"].cast("string").alias("repository"),
        F.flatten(F.array(*(matches(body, number) for number in range(len(PATTERNS))))).alias("matches"),
    )
    scanned = stored(scanned, "secret-candidates")
    so_far = Window.partitionBy("row", "kind").orderBy("place")
    found = scanned.select("row", "owner", "repository", F.explode("matches").alias("match")).select("row", "owner", "repository", "match.*")
    found = found.withColumn("end", F.sum("step").over(so_far)).filter("secret is not null")
    judged = found.join(ownership(found, copied_owners, copied_repositories), "secret").filter((F.col("kind") < len(BASE_PATTERNS)) | F.col("live"))
    names = F.array(*(F.lit(name) for name, *_ in PATTERNS))
    span = F.struct(
        (F.col("end") - F.col("length")).alias("start"), F.col("kind").alias("rank"), "end", names[F.col("kind")].alias("kind"), "owners", "repositories", "live"
    )
    lists = judged.groupBy(F.col("row").alias("of")).agg(F.sort_array(F.collect_list(span)).alias("secrets"))
    none = F.array().cast(lists.schema["secrets"].dataType)
    return scanned.join(lists, F.col("row") == F.col("of"), "left").select("doc_id", "text_hash", F.coalesce("secrets", none).alias("secrets"))


def matches(text: Column, number: int) -> Column:
    """One kind's matches in order: ``step`` from the last match's end to this one's, ``length``, and the secret's hash.

    Splitting at the pattern gives what lies between the matches, from which
    their places follow.  Secrets that are too short have no hash.
    """
    _, pattern, group, least = PATTERNS[number]
    whole = F.regexp_extract_all(text, F.lit(pattern), 0)
    secret = F.regexp_extract_all(text, F.lit(pattern), group) if group else whole
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), secret.alias("secret"))
    listed = F.transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()),
        lambda part, place: F.struct(
            F.lit(number).alias("kind"),
            place.alias("place"),
            (F.length(part["gap"]) + F.length(part["whole"])).cast("long").alias("step"),
            F.length(part["whole"]).cast("long").alias("length"),
            F.when(F.length(part["secret"]) >= least, F.sha2(part["secret"], 256)).alias("secret"),
        ),
    )
    return F.when(text.rlike(pattern), listed).otherwise(F.array().cast("array<struct<kind:int,place:int,step:bigint,length:bigint,secret:string>>"))


def ownership(found: DataFrame, copied_owners: int, copied_repositories: int) -> DataFrame:
    """Distinct owners and repositories of every secret, counted in steps so that a common one is never gathered."""
    places = found.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("one"))
    owners = places.groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
    return owners.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")).withColumn(
        "live", (F.col("owners") < copied_owners) & (F.col("repositories") < copied_repositories)
    )


def spans_text(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, secrets: Column, mark: str = "[removed credential]") -> Column:
    """The text with every live secret replaced by ``mark``, overlapping ones by a single mark.

    ``secrets`` are ordered by start.  What stands between the spans is also freed of
    further copies of the same secrets, which patterns may miss within longer words.
    """
    live = F.filter(secrets, lambda s: s["live"])

    def part(start: Column, end: Column) -> Column:
        return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))

    def after(done: Column, span: Column) -> Column:
        between = F.concat(part(done["end"], span["start"]), F.lit(mark))
        return F.struct(
            F.greatest(done["end"], span["end"]).alias("end"),
            F.concat(done["text"], F.when(span["start"] < done["end"], F.lit("")).otherwise(between)).alias("text"),
        )

    none = F.struct(F.lit(0).cast("long").alias("end"), F.lit("").alias("text"))
    whole = F.aggregate(live, none, after, lambda done: F.concat(done["text"], part(done["end"], F.length(text).cast("long"))))
    copies = F.array_distinct(F.transform(live, lambda s: part(s["start"], s["end"])))
    longest_first = F.array_sort(copies, lambda a, b: F.length(b) - F.length(a))
    return F.aggregate(longest_first, whole, lambda left, secret: F.replace(left, secret, F.lit(mark)))
