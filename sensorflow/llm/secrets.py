"""Finding credentials in texts, and telling live ones from copied examples.

Three strict patterns always count: assignments to a password-like name, access
key ids, and long hexadecimal strings. A fourth, loose pattern takes any long
token that mixes upper case, lower case and digits. Such tokens are judged by
who has them in the whole corpus: one found with many owners, or in many
repositories of one owner, is an example that people copy; any other looks live
and is reported as ``token``.

Only built-in functions are used. Values are kept as hashes after the first
step, so no credential is written to the intermediate table.

Odd inputs: NULL and empty texts have no credentials. A NULL owner or repository
is a value of its own. Repeated rows are reported once each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.store import stored

# Kind, pattern, group that holds the value, least length of the value.
STRICT = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
LOOSE = ("token", r"[A-Za-z0-9+/_-]{20,}", 0, 20)
KINDS = [kind for kind, *_ in (*STRICT, LOOSE)]
MAX_OWNERS = 2
MAX_REPOSITORIES = 5


def _matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches of a pattern: characters since the last match, length, and hash of the value if it is long enough."""
    found, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), values.alias("value"))

    def described(piece: Column, number: Column) -> Column:
        long_enough = F.length(piece["value"]) >= least
        if kind == LOOSE[0]:
            for needed in ("[A-Z]", "[a-z]", "[0-9]"):
                long_enough &= piece["value"].rlike(needed)
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            number.alias("number"),
            F.length(piece["gap"]).cast("long").alias("gap"),
            F.length(piece["match"]).cast("long").alias("length"),
            F.when(long_enough, F.xxhash64(piece["value"])).alias("value"),
        )

    # The last piece is the text after the last match.
    return F.when(text.rlike(pattern), F.filter(F.transform(pieces, described), lambda p: p["length"].isNotNull()))


def credentials(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", owner: str = "source", repository: str = "doc_id", max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array ordered by start.

    A span has ``start`` and ``end`` (characters, end exclusive), ``kind``, the
    corpus-wide numbers of ``owners`` and ``repositories`` with the same value,
    and ``live``: few owners have it, in few repositories.
    """
    whole = F.coalesce(documents[text], F.lit(""))
    none = F.array().cast("array<struct<kind:int,number:int,gap:bigint,length:bigint,value:bigint>>")
    scanned = stored(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            documents[doc_id].alias("doc_id"),
            documents[owner].alias("owner"),
            documents[repository].alias("repository"),
            F.concat(*[F.coalesce(_matches(whole, *rule), none) for rule in (*STRICT, LOOSE)]).alias("matches"),
        ),
        "credential-matches",
    )
    matches = scanned.select("row", "owner", "repository", F.explode("matches").alias("match")).select("row", "owner", "repository", "match.*")
    so_far = Window.partitionBy("row", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    spans = matches.withColumn("end", end).where(F.col("value").isNotNull()).withColumn("start", F.col("end") - F.col("length"))

    # A loose token that overlaps a strict match is the same credential.
    by_start, strict = Window.partitionBy("row").orderBy("start"), F.col("kind") < len(STRICT)
    ended = F.max(F.when(strict, F.col("end"))).over(by_start)
    begins = F.min(F.when(strict, F.col("start"))).over(by_start.rowsBetween(0, Window.unboundedFollowing))
    apart = (F.coalesce(ended, F.lit(0)) <= F.col("start")) & (F.coalesce(begins, F.col("end")) >= F.col("end"))
    spans = spans.withColumn("own", strict | apart).where("own")

    # One row per value, owner and repository first, so a value copied a billion times is no hot group.
    holders = spans.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = holders.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    spread = by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    few = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    judged = spans.join(spread, "value").withColumn("live", few).where(strict | F.col("live"))
    names = F.array(*[F.lit(kind) for kind in KINDS])
    span = F.struct("start", "kind", "end", F.element_at(names, F.col("kind") + 1).alias("name"), "owners", "repositories", "live")
    found = judged.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    return scanned.select("row", "doc_id").join(found, "row", "left").select(
        "doc_id",
        F.transform(
            F.coalesce("spans", F.array()),
            lambda s: F.struct(s["start"], s["end"], s["name"].alias("kind"), s["owners"], s["repositories"], s["live"]),
        ).alias("spans"),
    )


def report(found: DataFrame) -> DataFrame:
    """Counts per strict kind, a digest of the strict spans and all spans as ``kind:start:end`` text."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != LOOSE[0])), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )
