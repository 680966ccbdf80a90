"""Personal data in text, found and replaced with DataFrame functions only.

Regular expressions propose spans, validators confirm them (the Luhn checksum for card numbers, the remainder by 97
for bank accounts, ranges and digit counts for the rest), and words just before a span that name its kind raise its
score. Where a pattern could start anywhere in a long run of the same characters, it is held to the start of the run,
so that odd texts take no longer than others.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters before a span in which words that name its kind are looked for.
CONTEXT_CHARS = 40
#: Score of a confirmed span, and what a naming word adds.
CONFIRMED, NAMED = 0.7, 0.3
#: Matches of a text that are walked together.
RUN = 256

_LOCAL = r"[A-Za-z0-9._%+-]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_SPANS = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _digit_count(least: int, most: int) -> Callable[[Column], Column]:
    return lambda found: F.length(_digits(found)).between(least, most)


def passes_luhn(found: Column) -> Column:
    """Whether the digits of a card number, every second one from the right doubled, sum to a multiple of ten."""
    doubled = F.transform(
        F.split(F.reverse(_digits(found)), "(?<=.)(?=.)"),
        lambda digit, i: F.when(i % 2 == 0, digit.cast("int")).otherwise(digit.cast("int") * 2 - F.when(digit.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, digit: total + digit) % 10 == 0


def passes_mod_97(found: Column) -> Column:
    """Whether a bank account number, its first four characters moved to the end and letters read as 10 to 35, leaves 1."""
    plain = F.regexp_replace(found, " ", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    return F.aggregate(
        F.split(moved, "(?<=.)(?=.)"), F.lit(0),
        lambda rest, c: F.when(c.rlike("[0-9]"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97,
    ) == 1


#: Characters of a bank account number, spaces aside, by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban() -> str:
    """Account numbers that end where their country's do; those of a country without a known length end with the run."""
    known = [(codes.replace(" ", "|"), length - 4) for length, codes in IBAN_LENGTHS.items()]
    ends = [rf"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{rest}}}" for codes, rest in known]
    other = rf"(?!{'|'.join(codes for codes, _ in known)})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}+"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{'|'.join([*ends, other])})(?![A-Za-z0-9])))[A-Z]"


class Kind(NamedTuple):
    """``pattern`` proposes, ``confirms`` decides; ``needs`` is a cheap condition on texts that can match at all.

    A pattern with a group proposes the group, which may reach beyond the match: what is refused then hides no span
    that begins inside it.
    """

    name: str
    pattern: str
    confirms: Callable[[Column], Column]
    context: str
    needs: Callable[[Column], Column]
    group: int = 0


KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda found: F.lit(True),
         "mail|contact|write", lambda text: text.contains("@")),
    Kind("ip", r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", lambda found: found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
         r"\bip\b|address|host|server", lambda text: text.rlike(r"[0-9]\.[0-9]")),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", lambda found: F.when(_digit_count(13, 19)(found), passes_luhn(found)).otherwise(False),
         "card|visa|credit|debit|pay", lambda text: text.rlike(r"[0-9](?:[ -]?[0-9]){12}")),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _digit_count(9, 15),
         "phone|tel|call|mobile|fax", lambda text: text.contains("+")),
    Kind("iban", _iban(), passes_mod_97,
         "iban|account|bank", lambda text: text.rlike("[A-Z]{2}[0-9]{2}[ A-Z0-9]{11}"), group=1),
)


def _walk(matches: Column, start: Column, add: Callable[[Column, Column], Column]) -> Column:
    """The array ``out`` of the state that ``add`` makes from ``start``, match after match.

    An array is copied whenever it grows, so each run of matches fills one of its own. Time then grows with the matches
    and not with their square.
    """

    def walk_run(every: Column) -> Callable[[Column, Column], Column]:
        return lambda so_far, at: F.struct(
            F.aggregate(F.slice(every, at + 1, F.lit(RUN)), so_far["last"].withField("out", start["out"]), add).alias("last"),
            F.array_append(so_far["full"], so_far["last"]["out"]).alias("full"),
        )

    def walk(every: Column) -> Column:
        begin = F.struct(start.alias("last"), F.array(start["out"]).alias("full"))
        runs = F.sequence(F.lit(0), F.size(every), F.lit(RUN))
        return F.aggregate(runs, begin, walk_run(every), lambda done: F.flatten(F.array_append(done["full"], done["last"]["out"])))

    # As the only element of an array the matches are found once, not once in each run.
    return F.transform(F.array(matches), walk)[0]


def _spans_of(kind: Kind, text: Column) -> Column:
    """Confirmed spans of one kind. The pieces between matches tell where each match stands, in characters."""
    found, between = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)), F.split(text, kind.pattern, -1)
    none = F.array().cast(_SPANS)

    def add(so_far: Column, match: Column) -> Column:
        start = so_far["at"] + F.length(match["before"])
        end = start + F.length(match["found"])
        named = F.lower(F.right(match["before"], F.lit(CONTEXT_CHARS))).rlike(kind.context)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), F.when(named, CONFIRMED + NAMED).otherwise(CONFIRMED).alias("score"))
        taken = F.when(start >= so_far["free"], kind.confirms(match["found"])).otherwise(False)
        return F.struct(
            (start + 1 if kind.group else end).alias("at"), F.when(taken, end).otherwise(so_far["free"]).alias("free"),
            F.when(taken, F.array_append(so_far["out"], span)).otherwise(so_far["out"]).alias("out"),
        )

    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda f, b: F.struct(f.alias("found"), b.alias("before")))
    zero = F.lit(0).cast("bigint")
    walked = _walk(pairs, F.struct(zero.alias("at"), zero.alias("free"), none.alias("out")), add)
    return F.when(kind.needs(text), walked).otherwise(none)


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``docs`` with ``personal_data``, an array of (kind, start, end, score), by kind and place.

    Places are characters from 0, the end excluded. Spans of one kind never overlap, those of different kinds may. A
    null or empty text has none.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("personal_data", F.concat(*[_spans_of(kind, text) for kind in kinds]))


def redact_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``docs`` with every confirmed span of ``text`` replaced by the name of its kind, as in ``[EMAIL]``.

    Kinds are replaced in turn, so where spans overlap the first kind wins. Other text, and null, stays as it is.
    """
    for kind in kinds:
        found, between = F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(kind.group)), F.split("text", kind.pattern, -1)
        if kind.group:
            joined = _replace_reaching(kind, found, between)
        else:
            cleaned = F.transform(found, _replace(kind))
            joined = F.array_join(F.zip_with(between, cleaned, lambda b, c: F.concat(b, F.coalesce(c, F.lit("")))), "")
        docs = docs.withColumn("text", F.when(kind.needs(F.col("text")), joined).otherwise(F.col("text")))
    return docs


def _replace(kind: Kind) -> Callable[[Column], Column]:
    return lambda found: F.when(kind.confirms(found), f"[{kind.name.upper()}]").otherwise(found)


def _replace_reaching(kind: Kind, found: Column, between: Column) -> Column:
    """The text with confirmed spans replaced where only a span's first character parts the pieces ``between``.

    ``over`` counts the characters of the last replaced span that are still to be left out.
    """

    def add(so_far: Column, match: Column) -> Column:
        over = F.greatest(F.lit(0), so_far["over"] - F.length(match["before"]))
        taken = F.when(over == 0, kind.confirms(match["found"])).otherwise(False)
        put = F.when(taken, f"[{kind.name.upper()}]").when(over == 0, F.left(match["found"], F.lit(1))).otherwise("")
        part = F.concat(F.substr(match["before"], so_far["over"] + 1), put)
        left = F.when(taken, F.length(match["found"]) - 1).otherwise(F.greatest(F.lit(0), over - 1))
        return F.struct(F.array_append(so_far["out"], part).alias("out"), left.alias("over"))

    # The last piece has no match after it; an empty one stands in, which puts nothing.
    pairs = F.zip_with(found, between, lambda f, b: F.struct(F.coalesce(f, F.lit("")).alias("found"), b.alias("before")))
    return F.array_join(_walk(pairs, F.struct(F.array().cast("array<string>").alias("out"), F.lit(0).alias("over")), add), "")


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of four kinds, a digest of their places, and all ``spans``.

    Columns: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, score``; a span reads kind:start:end, and
    ``score`` is the highest one, 0 without spans.
    """
    base = [kind.name for kind in KINDS[:4]]
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(name: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s["kind"] == name)).cast("bigint").alias(f"n_{name}")

    return found.select(
        "doc_id", *map(count, base), F.sha2(listed(F.filter("personal_data", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"), F.coalesce(F.array_max("personal_data.score"), F.lit(0.0)).alias("score"),
    )
