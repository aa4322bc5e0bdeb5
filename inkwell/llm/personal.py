"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust their scores."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.session import ship_package
from inkwell.tables import load

REACH = 60  # characters before and after a span whose words count

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")


class Kind(NamedTuple):
    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    confirmed: Callable[[str], bool]
    score: float  # without any context
    context: re.Pattern[str]  # words that make the kind likelier
    certain: bool = True  # reported whatever the score


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their ``@`` so that long runs of letters are read once."""
    begun, at = 0, text.find("@")
    while at >= 0:
        before = text[begun:at]
        name = len(before) - len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if name else None
        if domain:
            yield at - name, domain.end()
        begun = domain.end() if domain else at + 1
        at = text.find("@", begun)


def matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    found = re.compile(pattern).finditer
    return lambda text: (m.span() for m in found(text))


def digits(span: str) -> str:
    return "".join(c for c in span if "0" <= c <= "9")


def is_address(span: str) -> bool:
    """Four numbers of at most 255."""
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in span.split(".")))


def passes_luhn(span: str) -> bool:
    """14 to 19 digits whose Luhn sum is a multiple of ten."""
    number = digits(span)
    if not 14 <= len(number) <= 19:
        return False
    doubled = "0246813579"  # digit sums of twice 0 to 9
    return sum(int(doubled[int(d)]) if i % 2 else int(d) for i, d in enumerate(reversed(number))) % 10 == 0


def passes_mod97(span: str) -> bool:
    """15 to 34 characters that, the first four moved to the end and letters read as 10 to 35, leave 1."""
    account = span.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def is_social_security(span: str) -> bool:
    area, group, serial = span.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def words(pattern: str) -> re.Pattern[str]:
    return re.compile(rf"\b(?:{pattern})\b", re.IGNORECASE)


# Order settles equal starts. A pattern's first part can begin only where its run begins, so a scan is linear.
KINDS = (
    Kind("email", emails, lambda span: True, 0.8, words("e-?mail|mail|contact|write|kontakt|contacto|correo|courriel")),
    Kind("ip", matches(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}"), is_address, 0.5, words("ip|address|host|server|client|login|adresse|dirección")),
    Kind("card", matches(r"[0-9](?:[ -]?[0-9])++"), passes_luhn, 0.7, words("cards?|credit|debit|visa|mastercard|amex|payment|karte|kreditkarte|carte|tarjeta")),
    Kind("phone", matches(r"\+[0-9][ ().0-9-]+[0-9]"), lambda span: 10 <= len(digits(span)) <= 15, 0.6, words("phone|tel|call|mobile|fax|cell|telefon|téléphone|teléfono")),
    Kind("iban", matches(r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b"), passes_mod97, 0.8, words("iban|bank|account|transfer|konto|compte|cuenta"), False),
    Kind("ssn", matches(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), is_social_security, 0.3, words("ssn|social|security|tax|taxpayer"), False),
)
# Words beside numbers that stand for nobody.
IMPERSONAL = words("example|sample|version|release|order|invoice|isbn|serial|sku|part|model|beispiel|exemple|ejemplo")
SPANS = "array<struct<start:int,end:int,kind:string,score:double>>"


def personal_spans(text: str, least: float) -> list[tuple[int, int, str, float]]:
    """Confirmed spans (start, end, kind, score) by start."""
    found = []
    for rank, kind in enumerate(KINDS):
        for start, end in kind.find(text):
            if not kind.confirmed(text[start:end]):
                continue
            around = f"{text[max(0, start - REACH) : start]} {text[end : end + REACH]}"
            score = kind.score + 0.2 * bool(kind.context.search(around)) - 0.3 * bool(IMPERSONAL.search(around))
            if kind.certain or score >= least:
                found.append((start, rank, end, min(1.0, max(0.0, round(score, 2)))))
    return [(start, end, KINDS[rank].name, score) for start, rank, end, score in sorted(found)]


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Add ``personal`` to ``docs``: an array of (start, end, kind, score), by start.

    E-mail and IP addresses, card numbers with a valid Luhn sum and international phone numbers are
    always listed; their score tells how much the words nearby speak for personal data.
    Bank accounts (IBAN, checked by mod 97) and social security numbers are listed
    from a score of ``least``: a social security number needs a word such as "SSN" beside it.
    Positions are characters of the whole text, the end exclusive; kinds may overlap. Null and empty
    texts have none, and repeated rows are handled alike. An older column ``personal`` is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("personal")
    schema = docs.withColumn("personal", F.lit(None).cast(SPANS)).schema
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("start", "end", "kind", "score"), s)) for s in personal_spans(t.as_py() or "", least)] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(span))], [*batch.schema.names, "personal"])

    return docs.mapInArrow(scan, schema)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many spans of each main kind of personal data it holds and where all of them are."""
    found = find_personal_data(load(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "personal")
    certain = [k.name for k in KINDS if k.certain]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, certain),
        F.sha2(listed(F.filter("personal", lambda s: s["kind"].isin(certain))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("personal")).alias("spans"),
        F.coalesce(F.array_max(F.transform("personal", lambda s: s["score"])), F.lit(0.0)).alias("top_score"),
    )
