"""Secrets in text: sure ones by their form, doubtful ones only next to the parts that complete a credential.

A password assignment, an access key or a long hex string is reported wherever it stands.  A bare client id, an
unlabelled 40-character string or a service address is harmless alone, so these are reported only when parts of the
complementary roles (identifier, secret, endpoint) lie within the same scope of the text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.session import stored


class Part(NamedTuple):
    """A form to look for: its role in a credential, whether it counts alone, the least length of its match and,
    if value_length is set, of its group 2."""

    kind: str
    role: str
    sure: bool
    pattern: str
    value_length: int = 0


_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
#: Matches are leftmost and don't overlap within a kind; the order is that of kinds at the same place.
PARTS = (
    Part("assign", "secret", True,
         rf"""((?i:password|passwd|secret|token|api_?key)){_VALUE}([A-Za-z0-9+/_.=-]+)""", 8),
    Part("access", "identifier", True, r"AKIA[A-Z0-9]{12,}"),
    Part("hex", "secret", True, r"[0-9a-f]{32,}"),
    Part("client", "identifier", False, rf"(?i:client|account|user|tenant)_?(?i:id){_VALUE}[A-Za-z0-9_.@-]+"),
    Part("opaque", "secret", False, r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"),
    Part("endpoint", "endpoint", False, r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?[A-Za-z0-9/_.%?=&-]*"),
)
#: What must lie in the scope of a doubtful part, by its role.
COMPLEMENT = {"identifier": ("secret",), "secret": ("identifier",), "endpoint": ("identifier", "secret")}
SCOPE = 400


def _matches(text: Column, part: Part) -> Column:
    """For each match: the characters between it and the match before, its own, and whether it counts."""
    found = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0))
    between = F.split(text, part.pattern, -1)
    ok = (lambda m: F.length(F.regexp_extract(m, part.pattern, 2)) >= part.value_length) if part.value_length else (
        lambda m: F.lit(True))
    each = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, m: F.struct(
        F.length(gap).alias("gap"), F.length(m).alias("size"), ok(m).alias("ok")))
    return F.when(text.rlike(part.pattern), each)


def _located(rows: DataFrame) -> DataFrame:
    """One row per counting match: key, kind, role, sure, start and end in code points."""
    every = F.array(*[F.struct(F.lit(i).alias("order"), F.lit(p.kind).alias("kind"), F.lit(p.role).alias("role"),
                               F.lit(p.sure).alias("sure"), F.col(p.kind).alias("found")) for i, p in enumerate(PARTS)])
    passed = Window.partitionBy("key", "order").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.select("key", F.explode(every).alias("p")).select("key", "p.*")
            .select("key", "order", "kind", "role", "sure", F.posexplode("found").alias("at", "m"))
            .withColumn("end", F.sum(F.col("m.gap") + F.col("m.size")).over(passed))
            .where("m.ok").select("key", "order", "kind", "role", "sure", (F.col("end") - F.col("m.size")).alias("start"), "end"))


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """The sure parts, and the doubtful ones that have a part of each complementary role within their scope.

    The interval join of a document's parts with each other is a range frame over their places, so a text full of
    credentials costs no pairs.
    """
    around = Window.partitionBy("key").orderBy("start").rangeBetween(-scope, scope)
    near = {role: F.max(F.col("role") == role).over(around) for role in COMPLEMENT}
    complete = F.lit(False)
    for role, others in COMPLEMENT.items():
        all_near = F.lit(True)
        for other in others:
            all_near = all_near & F.col(f"near_{other}")
        complete = complete | ((F.col("role") == role) & all_near)
    return parts.withColumns({f"near_{role}": near[role] for role in near}).where(F.col("sure") | complete)


def find_secrets(docs: DataFrame, scope: int = SCOPE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, key (of id and text), and spans, an array of (start, order, kind, end).

    Places are code points of the whole text, the end exclusive; spans stand by start, then in the order of PARTS.
    A null or empty text has no spans.  Repeated rows get equal results, other columns are left out.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key = F.sha1(F.concat_ws(" ", F.coalesce(F.col(id_col).cast("string"), F.lit("-")), text))
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), key.alias("key"), text.alias("text"))
                  .select("doc_id", "key", *[_matches(F.col("text"), p).alias(p.kind) for p in PARTS]))
    some_sure = F.greatest(*[F.coalesce(F.size(p.kind), F.lit(0)) for p in PARTS if p.role != "endpoint"]) > 0
    parts = _located(rows.where(some_sure).dropDuplicates(["key"]))
    spans = _linked(parts, scope).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("start", "order", "kind", "end"))).alias("spans"))
    return (rows.select("doc_id", "key").join(spans, "key", "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType))))


def secret_report(docs: DataFrame) -> DataFrame:
    """Digest of find_secrets: counts of the sure kinds, a checksum of their places, and all places as text."""
    listed = {p.kind: p for p in PARTS if p.sure}

    def places(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    sure = F.filter("spans", lambda s: s.kind.isin(*listed))
    kinds = F.transform("spans", lambda s: s.kind)
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in listed]
    return find_secrets(docs).select("doc_id", *counts, F.sha2(places(sure), 256).alias("base_sha256"),
                                     places(F.col("spans")).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of docs with every reported span replaced by mask; overlapping spans are masked as one."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = (find_secrets(docs, id_col=id_col, text_col=text_col).where(F.size("spans") > 0)
             .select("key", "spans").dropDuplicates(["key"]))
    keyed = docs.withColumn("_key", F.sha1(F.concat_ws(" ", F.coalesce(F.col(id_col).cast("string"), F.lit("-")), text)))
    done = F.aggregate(
        "_spans", F.struct(F.array().cast("array<string>").alias("kept"), F.lit(0).cast("long").alias("end")),
        lambda acc, s: F.struct(
            F.when(s.start >= acc.end, F.concat(acc.kept, F.array(F.substring(text, acc.end + 1, s.start - acc.end), F.lit(mask))))
            .otherwise(acc.kept).alias("kept"), F.greatest(acc.end, s.end).alias("end")),
        lambda acc: F.concat(F.array_join(acc.kept, ""), F.substring(text, acc.end + 1, F.length(text))))
    masked = keyed.join(found.select(F.col("key").alias("_key"), F.col("spans").alias("_spans")), "_key", "left")
    return masked.withColumn(text_col, F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(done)).select(*docs.columns)
