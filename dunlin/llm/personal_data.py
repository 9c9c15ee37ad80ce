"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust the score.

Card numbers must pass Luhn, account numbers (IBAN) the mod-97 check, and
address parts their range. Kinds without a checksum of their own need a
telling word close by to pass. Numbers that stand side by side are proposed
together and fail; stricter patterns find each of them. All in the JVM, no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm.common import count_of, listed, spans_of
from dunlin.operators.numbering import free_names
from dunlin.sources.tables import table_path

NEAR = 40  # characters on either side that are searched for context words
CONTEXT_WEIGHT = 0.3


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def mod97(value: Column) -> Column:
    """Remainder by 97 of an account number, its first four characters moved to the end."""
    compact = F.upper(F.regexp_replace(value, " ", ""))
    turned = F.split(F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4))), "")
    # A letter stands for a two-digit number: A is 10 and Z is 35.
    return F.aggregate(turned, F.lit(0), lambda total, c: F.when(
        c.rlike("[0-9]"), (total * 10 + c.cast("int")) % 97).otherwise((total * 100 + F.ascii(c) - 55) % 97))


def octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


# Length of an account number by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def iban_pattern() -> str:
    """Account numbers in groups of four, as long as their country has them; those of other countries as long as they go."""
    def form(countries: str, length: int) -> str:
        groups, rest = divmod(length - 4, 4)
        return rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else "")

    known = {length: countries.replace(" ", "|") for length, countries in IBAN_LENGTHS.items()}
    other = rf"(?!{'|'.join(known.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    forms = "|".join([*(form(countries, length) for length, countries in known.items()), other])
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{forms})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """A pattern, its validator, the score of a valid match, and words that raise it.

    ``within`` names the kind that its matches are reported as, where that kind has none.
    """

    pattern: str
    valid: object
    score: float
    context: str
    within: str | None = None


# A run is entered at its start or where the previous match ended, and never
# given back, so long texts without a match cost one pass.
is_card = lambda v: F.length(digits(v)).between(13, 19) & F.call_function("luhn_check", digits(v))
is_phone = lambda v: F.length(digits(v)).between(9, 15)
CARD_WORDS, PHONE_WORDS = "card|visa|credit|payment", "phone|call|tel|mobile|fax"
KINDS = {
    "email": Kind(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
                  lambda v: F.lit(True), 0.9, "mail|contact|write"),
    "ip": Kind(r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", octets, 0.6, "address|host|server|login"),
    "card": Kind(r"[0-9](?:[\x20-]?[0-9]){12,}+", is_card, 0.8, CARD_WORDS),
    "phone": Kind(r"\+[0-9][\x20().0-9-]+[0-9]", is_phone, 0.7, PHONE_WORDS),
    "single_card": Kind(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5})(?![0-9])",
                        is_card, 0.7, CARD_WORDS, "card"),
    "single_phone": Kind(r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[\x20.-]?[0-9]{2,4}){2}(?![0-9-])",
                         is_phone, 0.6, PHONE_WORDS, "phone"),
    "iban": Kind(iban_pattern(), lambda v: mod97(v) == 1, 0.9, "iban|account|bank"),
    "ssn": Kind(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
                lambda v: F.lit(True), 0.4, "ssn|social|security"),
}
NAMED = ["email", "ip", "card", "phone"]


def find_personal_data(df: DataFrame, text: str = "text", kinds: dict[str, Kind] | None = None) -> DataFrame:
    """Add ``personal``: valid spans by kind, then start, each with kind, start, end, value, score and rule.

    Matches of a rule are leftmost and do not overlap; a match that fails its
    validator is dropped and its characters are not searched again by that
    rule. A null text has no spans. An input column ``personal`` is replaced.
    """
    kinds = kinds or KINDS
    body, = free_names(df, "_body")
    names = dict(zip(kinds, free_names(df, *(f"_{kind}" for kind in kinds))))
    found = spans_of(df.withColumn(body, F.coalesce(F.col(text), F.lit(""))), body,
                     {names[name]: kind.pattern for name, kind in kinds.items()}, around=NEAR)

    def valid(name: str, kind: Kind) -> Column:
        reported = kind.within or name
        scored = lambda s: F.lit(kind.score) + F.when(
            F.lower(s["near"]).rlike(kind.context), CONTEXT_WEIGHT).otherwise(0.0)
        return F.transform(F.filter(names[name], lambda s: kind.valid(s["value"])), lambda s: F.struct(
            F.lit(list(kinds).index(reported)).alias("rank"), s["start"].alias("start"), s["end"].alias("end"),
            F.lit(reported).alias("kind"), s["value"].alias("value"), F.least(F.lit(1.0), scored(s)).alias("score"),
            F.lit(name).alias("rule")))

    found = found.withColumns({names[name]: valid(name, kind) for name, kind in kinds.items()})
    apart = lambda name, other: F.filter(names[name], lambda s: ~F.exists(
        names[other], lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))
    spans = F.array_sort(F.concat(*[apart(name, kind.within) if kind.within else F.col(names[name])
                                    for name, kind in kinds.items()]))
    return found.withColumn("personal", F.transform(spans, lambda s: s.dropFields("rank"))).drop(body, *names.values())


def personal_data_spans(spark: SparkSession, tables_dir: str, min_score: float = 0.6) -> DataFrame:
    """Personal data in every document.

    What the patterns of e-mail and IP addresses, card and phone numbers find
    is always reported and counted; other spans are added where checksum and
    context bring them to ``min_score``. ``max_score`` is the surest span of
    the document, null without any.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", F.filter(
        "personal", lambda s: s["rule"].isin(NAMED) | (s["score"] >= min_score)).alias("all"))
    found = found.withColumn("named", F.filter("all", lambda s: s["rule"].isin(NAMED)))
    return found.select(
        "doc_id", *[count_of("named", kind).alias(f"n_{kind}") for kind in NAMED],
        F.sha2(listed(F.col("named")), 256).alias("base_sha256"), listed(F.col("all")).alias("spans"),
        F.array_max(F.transform("all", lambda s: s["score"])).alias("max_score"))
