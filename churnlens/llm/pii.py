"""Find personal data in texts with built-in functions alone.

Regular expressions propose spans, check digits and ranges confirm them, and
words just before a span raise its score. Some kinds count only with such a
word, because their form alone is too common.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOCAL, HOST = "A-Za-z0-9._%+-", "A-Za-z0-9-"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
CONTEXT_CHARACTERS = 40
MIN_SCORE = 0.5
CONTEXT_BONUS = 0.3


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, a cheap test that can rule it out, its score and its context."""

    name: str
    pattern: str
    hint: str
    score: float
    context: str


#: Patterns start only where a run of their characters starts and never give characters back,
#: so that very long runs of letters or digits take linear time.
KINDS = (
    Kind("email", rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[{HOST}]++(?:\.[{HOST}]++)++", "@", 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".", 0.6, "ip|address|server|host"),
    Kind("card", r"(?<![0-9])[0-9](?:[ -]?+[0-9])++", "", 0.7, "card|visa|master|amex|credit"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", 0.6, "phone|tel|call|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "", 0.9, "iban|account|konto|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", 0.3, "ssn|social|security|insurance"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _mod_97(value: Column) -> Column:
    """Remainder of an IBAN's number: first four characters last, letters as 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    digits = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")

    def add(total: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return F.when(character == "", total).otherwise((total * F.when(number > 9, 100).otherwise(10) + number) % 97)

    return F.aggregate(digits, F.lit(0), add)


def _confirmed(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .when(kind == "card", F.when(F.length(digits).between(14, 19), F.call_function("luhn_check", digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .when(kind == "iban", _mod_97(value) == 1)
        .when(kind == "ssn", ~value.rlike("^(?:000|666|9..)|-00-|-0000$"))
        .otherwise(True)
    )


def _proposed(text: Column, kind: Kind) -> Column:
    """Matches of a kind in order, each with the text between it and the one before."""
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1))
    found = F.transform(
        pairs,
        lambda pair, i: F.struct(
            F.lit(kind.name).alias("kind"),
            i.alias("turn"),
            pair["0"].alias("value"),
            F.length(pair["1"]).alias("gap"),
            F.lower(F.right(pair["1"], F.lit(CONTEXT_CHARACTERS))).alias("context"),
        ),
    )
    return F.when(text.contains(kind.hint), F.filter(found, lambda x: x["value"].isNotNull())).otherwise(F.array())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data per document: ``doc_id`` and ``spans``.

    ``spans`` is an array of (start, rank, kind, end, value, score), by start
    and then by the order of ``KINDS``; positions count characters from 0, the
    end is exclusive. A null or empty text has no spans. Rows with the same
    ``doc_id`` are searched each on its own.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.concat(*[_proposed(text, k) for k in KINDS]).alias("found"))
    found = found.select("row", "doc_id", F.inline_outer("found")).repartition("row")
    within = Window.partitionBy("row", "kind").orderBy("turn")
    end = F.sum(F.col("gap") + F.length("value")).over(within)
    score, rank = F.lit(0.0), F.lit(0)
    for i, kind in enumerate(KINDS):
        bonus = F.when(F.col("context").rlike(rf"\b(?:{kind.context})"), CONTEXT_BONUS).otherwise(0.0)
        score = F.when(F.col("kind") == kind.name, F.least(F.lit(1.0), F.lit(kind.score) + bonus)).otherwise(score)
        rank = F.when(F.col("kind") == kind.name, i).otherwise(rank)
    span = F.struct(
        (F.col("end") - F.length("value")).alias("start"), rank.alias("rank"), "kind", "end", "value", score.alias("score")
    )
    sure = _confirmed(F.col("kind"), F.col("value")) & (score >= MIN_SCORE)
    spans = F.sort_array(F.collect_list(F.when(sure, span)))
    return found.withColumn("end", end).groupBy("row", "doc_id").agg(spans.alias("spans")).drop("row")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
