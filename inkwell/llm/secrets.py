"""Credentials in texts, with weak parts reported only beside the parts that complete them.

Everything is a built-in column expression: no row leaves the JVM and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.storage import spare
from inkwell.tables import load

# Kind, pattern, group whose length counts, characters that group needs at least.
STRONG = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
# A name that a secret belongs to, a mixed string that may be a key, and a place that a key opens.
# A key must also match each of the last patterns; its base64 padding belongs to it.
WEAK = (
    ("identifier", r"""\b(?i:user|user_?name|login|account(?:_?name)?|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[^\s"';&]+""", 0, 1),
    ("key", r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{20,}+)(?:={1,2}(?![A-Za-z0-9+/_=-]))?", 1, 20, ("[0-9]", "[a-z]", "[A-Z]")),
    ("endpoint", r"""\b[A-Za-z][A-Za-z0-9+.-]{1,15}://[^\s"'<>]+""", 0, 1),
)
KINDS = [k for k, *_ in STRONG + WEAK]
SPANS = "array<struct<start:int,rank:int,end:int>>"


def _running(items: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each item joined with all items before it, in as many passes as the length has binary digits.

    After a pass over distance p, an item covers itself and the 2p - 1 items before it.
    """

    def reach(done: Column, p: Column) -> Column:
        return F.when(p < F.size(done), F.transform(done, lambda x, i: F.when(i >= p, join(F.get(done, i - p), x)).otherwise(x))).otherwise(done)

    return F.aggregate(F.array(*(F.lit(1 << k) for k in range(31))), items, reach)


def _spans(text: Column, kind: str, pattern: str, group: int, least: int, needs: tuple[str, ...] = ()) -> Column:
    """Leftmost, non-overlapping matches as (start, rank of the kind, end) in characters.

    The lengths of the gaps between matches and of the matches, added up, give the positions. A match
    whose group is too short or lacks one of ``needs`` is passed over as a whole.
    """
    gaps = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sized = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    counts = lambda x: reduce(lambda n, need: F.when(x.rlike(need), n).otherwise(0), needs, F.length(x))
    lengths = F.transform(
        F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), sized.alias("sized")),
        lambda x: F.struct((F.length(x["gap"]) + F.length(x["whole"])).alias("end"), F.length(x["whole"]).alias("size"), counts(x["sized"]).alias("counts")),
    )
    placed = _running(lengths, lambda before, x: F.struct((before["end"] + x["end"]).alias("end"), x["size"].alias("size"), x["counts"].alias("counts")))
    span = lambda x: F.struct((x["end"] - x["size"]).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), x["end"].alias("end"))
    found = F.transform(F.filter(placed, lambda x: x["counts"] >= least), span)
    return F.when(text.rlike(pattern), found).otherwise(F.array()).cast(SPANS)


def _beside(spans: Column, others: Column, reach: int) -> Column:
    """The spans that have one of ``others`` less than ``reach`` characters before or after them, itself excepted.

    All borders are sorted once per direction. The last border of another span before each
    span is the nearest, so no pairs are formed.
    """
    event = "array<struct<at:int,asks:boolean,last:int,span:struct<start:int,rank:int,end:int>,near:boolean>>"
    asked = F.transform(spans, lambda s: F.struct(s.alias("span"), F.lit(False).alias("near")))
    for other, own in ((lambda s: s["end"], lambda s: s["start"]), (lambda s: -s["start"], lambda s: -s["end"])):
        borders = F.transform(others, lambda o: F.struct(other(o).alias("at"), F.lit(False), other(o), F.lit(None), F.lit(None))).cast(event)
        places = F.transform(asked, lambda s: F.struct(own(s["span"]).alias("at"), F.lit(True), F.lit(None), s["span"], s["near"])).cast(event)
        last = _running(
            F.array_sort(F.concat(borders, places)),
            lambda before, x: F.struct(x["at"].alias("at"), x["asks"].alias("asks"), F.greatest(before["last"], x["last"]).alias("last"), x["span"].alias("span"), x["near"].alias("near")),
        )
        close = lambda x: x["near"] | F.coalesce(x["at"] - x["last"] < reach, F.lit(False))
        asked = F.transform(F.filter(last, lambda x: x["asks"]), lambda x: F.struct(x["span"].alias("span"), close(x).alias("near")))
    return F.when(F.size(spans) > 0, F.transform(F.filter(asked, lambda s: s["near"]), lambda s: s["span"])).otherwise(F.array()).cast(SPANS)


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Add ``secrets`` to ``docs``: an array of (start, end, kind, strong), by start.

    Strong kinds stand alone: assigned passwords and tokens, access key ids, long hex strings.
    Weak kinds are ordinary text on their own and count only when a part that completes them
    is within ``reach`` characters: a name or a mixed-case key needs the other or a strong
    secret, and an endpoint needs a secret beside it that is itself linked to a name. The
    intervals of one text are joined within its row. Positions are characters, the end exclusive.
    A null text has none. The work grows with the length of a text and, up to a logarithm, with its matches.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "secrets"]
    spans_of = spare(docs, "_found")
    found = docs.select(*columns, F.struct(*(_spans(text, *k).alias(k[0]) for k in STRONG + WEAK)).alias(spans_of))
    of = lambda kind: F.col(spans_of)[kind]
    secret = F.concat(of("assign"), of("hex"), of("key"))
    name = F.concat(of("access"), of("identifier"))
    any_weak = F.size(of("identifier")) + F.size(of("key")) + F.size(of("endpoint")) > 0
    linked = F.concat(
        _beside(of("identifier"), secret, reach),
        _beside(of("key"), F.concat(name, of("endpoint")), reach),
        _beside(of("endpoint"), _beside(secret, name, reach), reach),
    )
    strong = F.concat(*(of(k) for k, *_ in STRONG))
    spans = F.array_sort(F.when(any_weak, F.concat(strong, linked)).otherwise(strong))
    named = F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1).alias("kind"), (s["rank"] < len(STRONG)).alias("strong")
        ),
    )
    return found.withColumn("secrets", named).drop(spans_of)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many secrets of each strong kind it holds and where all its secrets are."""
    found = find_secrets(load(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(k) for k, *_ in STRONG),
        F.sha2(listed(F.filter("secrets", lambda s: s["strong"])).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
