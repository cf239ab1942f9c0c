"""Find credentials in texts and tell live-looking ones from copied examples.

Three patterns report every match. Beyond them, generic key-like strings are
candidates. All found strings are hashed and counted over the corpus by
distinct owner and repository: one that stays with one or two owners looks live,
one that more owners hold is an example that people copy. Copies of one text
count once, so a leaked key stays live however often its page is mirrored. Only
live-looking generic candidates are reported.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.workspace import Workspace

# Java looks up single characters of a class in a table, but tries its ranges one by one.
KEY_CHARS = f"[{string.ascii_letters}{string.digits}+/_-]"
HEX_CHARS = "[0123456789abcdef]"

# Kind, pattern, the group that holds the secret, and its least length. A match
# whose secret is too short is dropped, and the search goes on behind it.
BASE = (
    # The first two letters rule out most places before all words are tried.
    ("assign", r"""(?=[pstaPSTA][aeopAEOP])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", f"{HEX_CHARS}{{32,}}", 0, 32),
)
# Key-like: 24 or more characters, among them a digit, a small and a capital letter. Most characters of a text
# are of this class, so only the first of a run is tried.
GENERIC = ("generic", f"(?<!{KEY_CHARS}){KEY_CHARS}{{24,}}", 0, 24)

SPAN = "array<struct<start:int,rank:int,kind:string,end:int,secret:string>>"


def _spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of a pattern with their places in code points.

    The pieces between matches, as `split` cuts them, and the matches
    themselves alternate, so a match starts at the sum of what precedes it.
    That takes several searches, so texts without any match, most of them, are ruled out by one.
    """
    regex = F.lit(pattern)
    matches = F.regexp_extract_all(text, regex, F.lit(0))
    secrets = F.regexp_extract_all(text, regex, F.lit(group)) if group else matches
    parts = F.arrays_zip(matches.alias("whole"), secrets.alias("secret"),
                         F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)).alias("gap"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["whole"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), part["secret"].alias("secret"))
        kept = F.when(F.char_length(part["secret"]) >= least, F.array(span)).otherwise(F.array().cast(SPAN))
        return F.struct(end.alias("at"), F.concat(done["found"], kept).alias("found"))

    found = F.aggregate(parts, empty, step, lambda done: done["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def _render(spans: Column) -> Column:
    """kind:start:end by start, then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan(docs: DataFrame, *, owner: Column, repository: Column, max_owners: int = 2,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Report the credentials of every row of `docs`.

    Each row of the result has the id, the matches of each base kind (n_assign,
    n_access, n_hex), `base` (their spans) and `spans` (those and the generic
    ones that look live), both as kind:start:end by start and comma-joined; and
    how many of the reported spans look live (n_live) or are copied examples
    (n_example). A secret is an example if more than `max_owners` owners hold it
    and none of them has most of the repositories that do: an owner's own key
    stays live when it leaks into a few others' repositories. A text that several owners
    hold counts for the first of them by name. Places are code points, the
    end exclusive. A null text is empty; a null owner or repository counts as
    one. Rows with equal ids are reported each. Generic strings that overlap
    a base match aren't candidates. An empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "secrets")
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.concat(*[_spans(text, rank, *kind) for rank, kind in enumerate(BASE)])
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"), F.xxhash64(text).alias("text"),
        base.alias("base"), _spans(text, len(BASE), *GENERIC).alias("generic"))
    key_like = F.filter("generic", lambda g: g["secret"].rlike("[0-9]") & g["secret"].rlike("[a-z]")
                        & g["secret"].rlike("[A-Z]")
                        & ~F.exists("base", lambda b: (b["start"] < g["end"]) & (g["start"] < b["end"])))
    hashed = F.transform(F.concat("base", key_like), lambda s: s.withField("secret", F.sha2(s["secret"], 256)))
    # Only digests of the secrets are stored, and each text is searched once.
    found = work.land(found.select("row", "id", "owner", "repository", "text", hashed.alias("all")), "found")

    each = found.select("row", "owner", "repository", "text", F.explode("all").alias("span"))
    holders = each.groupBy(F.col("span.secret").alias("secret"), "text").agg(
        F.min(F.struct("owner", "repository")).alias("first"))
    owners = (holders.select("secret", "first.owner", "first.repository").distinct()
              .groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
              .groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"),
                                     F.max("repositories").alias("most")))
    # Landed, so that the join can split the places of a secret that is found very often.
    owners = work.land(owners, "owners")
    judged = each.withColumn("secret", F.col("span.secret")).join(owners, "secret")
    live = (F.col("owners") <= max_owners) | (2 * F.col("most") > F.col("repositories"))
    reported = judged.where(live | (F.col("span.rank") < len(BASE)))
    per_row = reported.groupBy("row").agg(
        F.collect_list("span").alias("spans"),
        F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_example"))

    def count(kind: str) -> Column:
        return F.size(F.filter("all", lambda s: s["kind"] == kind)).cast("bigint")

    base_spans = F.filter("all", lambda s: s["rank"] < len(BASE))
    return found.join(per_row, "row", "left").select(
        F.col("id").alias(id_col), *[count(kind[0]).alias(f"n_{kind[0]}") for kind in BASE],
        _render(base_spans).alias("base"), F.coalesce(_render(F.col("spans")), F.lit("")).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_example", F.lit(0)).alias("n_example"))
