"""Secret scanning that links the parts of multipart credentials.

Three patterns are secrets by themselves: a value assigned to a telling name,
a cloud access identifier and a long run of hexadecimal digits. Other
patterns are weak: a login name, a service address, a bare 40-character key
or a short password could be anything. A weak part is reported only where its
complement stands near it in the same block of text: a secret needs an
identifier, an identifier needs a secret, an address needs both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.shared import text_hash, whole_rows


@dataclass(frozen=True)
class Part:
    """``value`` is the group whose length counts; from ``strong`` characters on, a match is a secret by itself."""

    kind: str
    role: str
    pattern: str
    value: int = 0
    strong: int | None = None


PARTS = [
    Part("assign", "secret", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Part("access", "identifier", r"AKIA[A-Z0-9]+", 0, 18),
    Part("hex", "secret", r"[0-9a-f]{16,}", 0, 16),
    Part("login", "identifier", r"""(?i:user_?name|user|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@+-]{3,}"""),
    Part("key", "secret", r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])"),
    Part("endpoint", "endpoint", r"""[a-z][a-z0-9+]{1,15}://[^\s"'<>]+"""),
    # Login and password inside an address: scheme://login:password@host
    Part("address_login", "identifier", r"""(?<=://)[^\s:/@"'<>]++(?=:[^\s/@"'<>]++@)"""),
    Part("address_password", "secret", r"""(?<=:)(?<=://[^\s:/@"'<>]{1,255}:)[^\s/@"'<>]++(?=@)"""),
]


def _matches(text: str, number: int, part: Part) -> Column:
    """The part's matches in order, each with the length of what lies between it and the one before.

    ``split`` and ``regexp_extract_all`` find the same matches, so that
    position follows from lengths. Only texts with a match take that way.
    """
    pattern = F.lit(part.pattern)
    found = F.arrays_zip(
        F.split(F.col(text), part.pattern, -1).alias("gap"),
        F.regexp_extract_all(F.col(text), pattern, F.lit(0)).alias("found"),
        F.regexp_extract_all(F.col(text), pattern, F.lit(part.value)).alias("value"))
    shaped = F.transform(
        F.filter(found, lambda x: x["found"].isNotNull()),
        lambda x, i: F.struct(
            F.lit(number).alias("part"), i.alias("i"), F.length(x["gap"]).alias("gap"),
            F.regexp_count(x["gap"], F.lit(r"\n\s*\n")).alias("breaks"),
            F.length(x["found"]).alias("size"), F.length(x["value"]).alias("value")))
    return F.when(F.col(text).rlike(part.pattern), shaped)


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text", reach: int = 300,
                 parts: list[Part] = PARTS) -> DataFrame:
    """One row per document: its id as ``id``, ``_hash`` of its text, and ``secrets``.

    ``secrets`` is an array of (start, part, end, kind, strong) in order of
    start, positions in characters, end exclusive. Weak parts are linked
    if at most ``reach`` characters lie between them, and never across a blank line. NULL and empty
    texts have no secrets. Rows that repeat id and text come out as often as
    they went in. Columns other than id and text are ignored.
    """
    empty = F.array().cast("array<struct<part:int,i:int,gap:int,breaks:int,size:int,value:int>>")
    each = F.concat(*[F.coalesce(_matches(text, n, p), empty) for n, p in enumerate(parts)])
    rows = docs.select(F.col(id).alias("id"), text_hash(text).alias("_hash"), F.explode_outer(each).alias("m"))
    # Equal documents fold into one before rows move.
    rows = (rows.select("id", "_hash", "m.*").groupBy("id", "_hash", "part", "i", "gap", "breaks", "size", "value")
            .agg(F.count(F.lit(1)).alias("copies")).repartition("id", "_hash"))

    so_far = Window.partitionBy("id", "_hash", "part").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.select("id", "_hash", "part", "value", "copies", F.sum(F.col("gap") + F.col("size")).over(so_far).alias("end"),
                         F.col("size"), F.sum("breaks").over(so_far).alias("block"))
    placed = placed.withColumn("start", F.col("end") - F.col("size"))

    is_strong = F.coalesce(*[F.when(F.col("part") == n, F.col("value") >= p.strong if p.strong else F.lit(False))
                             for n, p in enumerate(parts)])
    role = {r: F.col("part").isin([n for n, p in enumerate(parts) if p.role == r]) for r in ("identifier", "secret", "endpoint")}
    block = Window.partitionBy("id", "_hash", "block")
    # Running values in both directions find the nearest part on each side without making pairs.
    before = block.orderBy("start", "end", "part").rowsBetween(Window.unboundedPreceding, 0)
    after = block.orderBy(F.desc("start"), F.desc("end"), F.desc("part")).rowsBetween(Window.unboundedPreceding, 0)

    def near(name: str) -> Column:
        ended, starts = F.max(F.when(role[name], F.col("end"))).over(before), F.min(F.when(role[name], F.col("start"))).over(after)
        return F.coalesce(F.col("start") - ended <= reach, F.lit(False)) | F.coalesce(starts - F.col("end") <= reach, F.lit(False))

    linked = placed.withColumns({"strong": is_strong, "_identifier": near("identifier"), "_secret": near("secret")})
    reported = F.col("strong") | F.col("_identifier") & F.col("_secret")
    kind = F.element_at(F.array(*[F.lit(p.kind) for p in parts]), F.col("part") + 1)
    span = F.struct("start", "part", "end", kind.alias("kind"), "strong")
    return (linked.groupBy("id", "_hash")
            .agg(F.array_sort(F.collect_list(F.when(F.col("part").isNotNull() & reported, span))).alias("secrets"),
                 F.max("copies").alias("copies"))
            .select("id", "_hash", "secrets", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"))
            .drop("_copy"))


def mask_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text", mask: str = "[SECRET]", **options) -> DataFrame:
    """``docs`` with every reported secret in ``text`` replaced by ``mask``.

    Secrets that overlap get one mask. Other columns and rows stay as they are.
    """
    found = find_secrets(docs, id, text, **options).where(F.size("secrets") > 0).dropDuplicates(["id", "_hash"])
    # Of overlapping secrets the first starts a mask; the text between masks is kept.
    reach = F.aggregate(
        "secrets", F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<from:bigint,n:bigint>>").alias("kept")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when((s["start"] >= a["at"]) & ((s["start"] > a["at"]) | (F.size(a["kept"]) == 0)),
                   F.concat(a["kept"], F.array(F.struct((a["at"] + 1).alias("from"), (s["start"] - a["at"]).alias("n")))))
            .otherwise(a["kept"]).alias("kept")))
    keep = found.select(F.col("id").alias("_id"), "_hash", reach.alias("_keep"))
    joined = whole_rows(docs, text).alias("d").join(
        keep.alias("k"), F.col(f"d.row.`{id}`").eqNullSafe(F.col("k._id")) & (F.col("d._hash") == F.col("k._hash")), "left")
    value = F.col(f"d.row.`{text}`")
    pieces = F.concat(
        F.transform("k._keep.kept", lambda p: F.substring(value, p["from"].cast("int"), p["n"].cast("int"))),
        F.array(F.substring(value, (F.col("k._keep.at") + 1).cast("int"), F.length(value))))
    masked = F.coalesce(F.array_join(pieces, mask), value)
    return joined.select(*[masked.alias(c) if c == text else F.col(f"d.row.`{c}`") for c in docs.columns])
