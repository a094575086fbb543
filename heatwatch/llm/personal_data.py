"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find what is certain. Looser patterns propose further spans, on which several
labelers vote: the form of the span, a gazetteer (top-level domains, dial codes, card issuers) and
the words before it. Expectation-maximisation estimates from all votes how reliable each labeler is
and how likely each pattern of votes is right; these probabilities train a logistic classifier on what
the span and its surroundings look like, which decides on the spans the strict patterns didn't take. So a
span can be taken that some labelers miss, and left that they are fooled by. Everything that touches the texts
is made of Spark's own functions; the driver only sees how often each pattern of votes and features occurs.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.sources.workspace import stored


@dataclass(frozen=True)
class Kind:
    """Patterns of one kind. Possessive quantifiers and fixed places to begin keep them linear."""

    name: str
    hint: str
    strict: str
    loose_hint: str
    loose: str
    known: str
    cue: str


# Top-level domains: the common generic ones, and those of countries by their first letter.
GENERIC_DOMAINS = "com|org|net|edu|gov|mil|int|info|biz|name|pro|io|app|dev|online|site|shop|blog|cloud|tech|xyz|example|test"
COUNTRY_DOMAINS = (
    "a[cdefgilmoqrstuwxz]|b[abdefghijmnorstvwyz]|c[acdfghiklmnoruvwxyz]|d[ejkmoz]|e[cegrstu]|f[ijkmor]|g[abdefghilmnpqrstuwy]"
    "|h[kmnrtu]|i[delmnoqrst]|j[emop]|k[eghimnprwyz]|l[abcikrstuvy]|m[acdeghklmnopqrstuvwxyz]|n[acefgilopruz]|om|p[aefghklmnrstwy]"
    "|qa|r[eosuw]|s[abcdeghiklmnorstuvxyz]|t[cdfghjklmnortvwz]|u[agksyz]|v[aceginu]|w[fs]|y[et]|z[amw]"
)
# International dial codes by zone.
DIAL_CODES = (
    "1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
    "|21[12368]|2[2346][0-9]|25[0-8]|29[0-9]|35[0-9]|37[0-8]|38[0-35-79]|42[013]|50[0-9]|59[0-9]|67[0-9]|68[0-9]|69[0-2]"
    "|80[08]|85[02356]|88[0-368]|96[0-8]|97[0-7]|99[2-68]"
)
# First digits of card numbers by issuer: Visa, Mastercard, American Express, Diners Club, JCB, Discover, UnionPay, Maestro.
CARD_RANGES = "4|5[1-5]|222[1-9]|22[3-9]|2[3-6]|27[01]|2720|3[47]|30[0-5]|3[689]|35(?:2[89]|[3-8])|6011|64[4-9]|65|62|50|5[6-9]|6[0-9]"

WHOLE = r"(?:\G|(?<![{0}]))"
KINDS = [
    Kind(
        "email",
        "@",
        WHOLE.format("A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"(?i)[\[(]at[\])]",
        r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?[\[(]at[\])] ?[a-z0-9-]{1,63}+(?: ?(?:\.|[\[(]dot[\])]) ?[a-z0-9-]{1,63}+){1,8}+",
        rf"(?i)\.(?:{GENERIC_DOMAINS}|{COUNTRY_DOMAINS})$",
        r"(?i)\b(?:e-?mail|mail|contact|write|correo|courriel|kontakt)\b",
    ),
    Kind(
        "ip",
        r"[0-9]\.[0-9]",
        WHOLE.format("0-9") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\[\.\][0-9]",
        r"(?<![0-9.])[0-9]{1,3}+(?:\[\.\][0-9]{1,3}+){3}+(?![0-9])",
        r"^(?!0|127|255)",
        r"(?i)\b(?:ip|address|server|host|login|from|adresse|servidor)\b",
    ),
    Kind(
        "card",
        r"[0-9]{2}|[0-9][ -][0-9]",
        r"[0-9](?:[\x20-]?[0-9])++",
        r"[0-9]{4}[./][0-9]{4}",
        r"(?<![0-9./])[0-9]{4}+(?:[./][0-9]{4}+){3}+(?![0-9./])",
        rf"^(?:{CARD_RANGES})",
        r"(?i)\b(?:card|visa|mastercard|credit|debit|carte|tarjeta|karte)\b",
    ),
    Kind(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"[0-9]{3}[). -]+[0-9]{3}",
        r"(?<![0-9+.-])(?:00[1-9][0-9]{0,2}[ -])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
        rf"^(?:\+|00)(?:{DIAL_CODES})|^\(?[2-9][0-8][0-9]\)?[ .-]?[2-9]",
        r"(?i)\b(?:phone|tel|telephone|call|mobile|fax|cell|telefon|telefono|appelez)\b",
    ),
]
# Card numbers inside a longer row of digits: unbroken, or in groups of four with or without a shorter last one.
GROUPED = r"[0-9]{4}([ -])[0-9]{4}\2[0-9]{4}\2[0-9]{4}"
CARDS_IN_A_ROW = [rf"(?<![0-9])(?=({card})(?![0-9]))" for card in ("[0-9]{16,19}", GROUPED, GROUPED + r"\2[0-9]{1,3}")]
VOTES = ["form", "gazetteer", "context"]
# What a span and its surroundings look like, seen by the classifier and not by the labelers.
FEATURES = ["stands_free", "follows_mark", "ends_free", "one_separator", "long", "in_prose", "first"]
CONTEXT = 40
ROUNDS = 50


# SQL for the sums of the first 0, 1, 2, ... numbers of the array {0}. They are added up in blocks, so that long
# arrays take little more than linear time. transform(array(x), name -> ...)[0] works x out once.
RUNNING_SUMS = """
transform(array({0}), n ->
  transform(array(transform(sequence(0, size(n), 64), s -> aggregate(slice(n, s + 1, 64), 0, (x, y) -> x + y))), b ->
    transform(array(transform(b, (_, i) -> aggregate(slice(b, 1, i), 0, (x, y) -> x + y))), before ->
      transform(sequence(0, size(n)), i ->
        before[int(i div 64)] + aggregate(slice(n, i - i % 64 + 1, i % 64), 0, (x, y) -> x + y))
    )[0])[0])[0]"""
LENGTHS = "transform(m.pieces, (p, i) -> length(p) + if(i > 0 and {0} = 0, length(m.found[i - 1]), 0))"


# SQL for the strict spans of all kinds in blocks, each with its outermost places, so that a search skips most of them.
TAKEN = """
transform(array(flatten(array({0}))), all_ ->
  transform(sequence(0, size(all_), 256), i ->
    transform(array(slice(all_, i + 1, 256)), part -> struct(array_min(part.start) AS start, array_max(part.end) AS end, part AS spans))[0]))[0]"""


def spans(text: str, pattern: str, group: int = 0) -> str:
    """SQL for array<struct<start, end, value, before, after>>: a pattern's matches in the SQL expression text.

    They stand leftmost first and never overlap. Positions count code points from 0, end exclusive. They are the lengths of
    the matches and of the pieces between them, summed up; before and after are the ends of these pieces. With a
    group, the pattern matches an empty place, and the value is what the group sees from there.
    """
    sums = RUNNING_SUMS.format(LENGTHS.format(group))
    return f"""
transform(array(named_struct('found', regexp_extract_all({text}, r'{pattern}', {group}), 'pieces', split({text}, r'{pattern}', -1))), m ->
  transform(array({sums}), sums ->
    transform(m.found, (v, i) -> named_struct(
      'start', sums[i + 1], 'end', sums[i + 1] + length(v), 'value', v,
      'before', right(m.pieces[i], {CONTEXT}), 'after', left(m.pieces[i + 1], 1))))[0])[0]"""


def _right(kind: str, value: Column) -> Column:
    """The checks that a strict match must pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _cards_in_a_row(matches: str) -> Column:
    """Right card numbers that begin and end with a group of digits of the matches; they may overlap.

    The patterns match the empty places before the numbers. The space in front keeps a match at the
    very beginning from being lost when the text is split there.
    """
    moved = "s -> named_struct('start', s.start + c.start - 1, 'end', s.end + c.start - 1, 'value', s.value, 'before', s.before, 'after', s.after)"
    each = [f"transform({spans("' ' || c.value", pattern, 1)}, {moved})" for pattern in CARDS_IN_A_ROW]
    return F.filter(F.expr(f"flatten(transform({matches}, c -> concat({', '.join(each)})))"), lambda s: _right("card", s["value"]))


def _apart(found: Column) -> Column:
    """Spans from left to right without those that overlap one already kept."""

    def keep(kept: Column, s: Column) -> Column:
        return F.when(F.coalesce(F.try_element_at(kept, F.lit(-1))["end"] <= s["start"], F.lit(True)), F.concat(kept, F.array(s))).otherwise(kept)

    return F.aggregate(F.array_sort(found), F.slice(found, 1, 0), keep)


def _votes(kind: Kind, span: Column, i: Column) -> Column:
    """Votes of the labelers on a span (its checks, the gazetteer, the words before it), and its features."""
    plain = F.regexp_replace(span["value"], r"(?i) ?[\[(](?:dot|\.)[\])] ?|\[\.\]", ".")
    plain = F.regexp_replace(plain, r"(?i) ?[\[(]at[\])] ?", "@")
    before, after = span["before"], span["after"]
    votes = [_right(kind.name, plain), plain.rlike(kind.known), before.rlike(kind.cue)]
    features = [
        before.rlike(r"(?:^|[\s(\[<\"'])$"),
        before.rlike(r"[:=#] ?$"),
        after.rlike(r"^(?:[\s.,;:!?)\]>\"']|$)"),
        ~F.regexp_replace(span["value"], "[A-Za-z0-9]", "").rlike(r"(.).*(?!\1)."),
        F.length(span["value"]) >= 15,
        before.rlike("[a-z]{2,} [^ ]* ?$"),
        i == 0,
    ]
    named = [v.cast("int").alias(n) for n, v in zip([*VOTES, *FEATURES], [*votes, *features])]
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), *named)


def _right_spans(kind: Kind) -> Column:
    return F.filter(f"all_{kind.name}", lambda s: _right(kind.name, s["value"]))


def _places(kind: Kind) -> Column:
    return F.transform(kind.name, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(kind.name)


def _voted(kind: Kind) -> Column:
    return F.transform(F.concat(kind.name, f"more_{kind.name}"), lambda s, i: _votes(kind, s, i)).alias(f"votes_{kind.name}")


def found_spans(documents: DataFrame) -> DataFrame:
    """Per row: doc_id, and for each kind the strict spans and the votes on strict and proposed ones."""
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digits = F.col("text").rlike("[0-9]")
    rows = rows.withColumns({"digits": digits, "at": F.contains("text", F.lit("@")), "bracket": F.col("text").rlike(r"[\[(]")})
    none = "array<struct<start:int,end:int,value:string,before:string,after:string>>"
    for kind in KINDS:
        worth = F.col("at") if kind.name == "email" else F.col("digits") & F.col("text").rlike(kind.hint)
        may = F.col("bracket") if kind.name == "email" else F.col("digits")
        strict = F.when(worth, F.expr(spans("text", kind.strict))).otherwise(F.array().cast(none))
        loose = F.when(may & F.col("text").rlike(kind.loose_hint), F.expr(spans("text", kind.loose))).otherwise(F.array().cast(none))
        rows = rows.withColumns({f"all_{kind.name}": strict, f"more_{kind.name}": loose})
    rows = rows.withColumns({k.name: _right_spans(k) for k in KINDS})
    joined = F.filter("all_card", lambda s: (F.length(s["value"]) > 16) & ~_right("card", s["value"]))
    rows = rows.withColumn("joined", joined).withColumn("more_card", F.concat("more_card", _cards_in_a_row("joined")))
    rows = rows.select("doc_id", *map(_places, KINDS), *map(_voted, KINDS))
    return rows.withColumn("taken", F.expr(TAKEN.format(", ".join(k.name for k in KINDS))))


def reliabilities(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Probability that each pattern of votes is right, by expectation-maximisation.

    Labelers are taken as independent given the truth; each has a rate of yes votes on right and on
    wrong spans, which start at 0.9 and 0.2. One count is added to everything, so that no rate becomes
    certain.
    """
    width = len(next(iter(counts), ()))
    prior, yes, no = 0.5, [0.9] * width, [0.2] * width
    right: dict[tuple[int, ...], float] = {}
    for _ in range(ROUNDS):
        for votes in counts:
            a = prior * math.prod(p if v else 1 - p for v, p in zip(votes, yes))
            b = (1 - prior) * math.prod(p if v else 1 - p for v, p in zip(votes, no))
            right[votes] = a / (a + b)
        total, good = sum(counts.values()), sum(n * right[v] for v, n in counts.items())
        prior = (good + 1) / (total + 2)
        for i in range(width):
            voted = [(n, right[v]) for v, n in counts.items() if v[i]]
            yes[i] = (sum(n * r for n, r in voted) + 1) / (good + 2)
            no[i] = (sum(n * (1 - r) for n, r in voted) + 1) / (total - good + 2)
    return right


def span_classifier(counts: dict[tuple[int, ...], int]) -> list[float]:
    """Weights of a logistic classifier: one for each vote and feature, then a constant.

    counts says how often each pattern of votes, followed by features, occurs. The classifier learns the
    probabilities that the votes alone have, from all that it sees of a span.
    """
    width, voted = len(VOTES) + len(FEATURES), Counter()
    for pattern, n in counts.items():
        voted[pattern[: len(VOTES)]] += n
    right, total = reliabilities(voted), sum(counts.values())
    weights = [0.0] * (width + 1)
    for _ in range(300 if counts else 0):
        slope = [0.01 * w for w in weights]
        for pattern, n in counts.items():
            inputs = (*pattern, 1)
            score = sum(w * x for w, x in zip(weights, inputs))
            error = n / total * (1 / (1 + math.exp(-score)) - right[pattern[: len(VOTES)]])
            slope = [s + error * x for s, x in zip(slope, inputs)]
        weights = [w - s for w, s in zip(weights, slope)]
    return weights


def _accepted(weights: list[float]) -> Callable[[Column], Column]:
    """Whether the classifier takes a proposed span, which must not overlap a strict one."""

    def accepted(s: Column) -> Column:
        def overlaps(other: Column) -> Column:
            return (other["start"] < s["end"]) & (s["start"] < other["end"])

        clear = ~F.coalesce(F.exists("taken", lambda block: overlaps(block) & F.exists(block["spans"], overlaps)), F.lit(False))
        return (sum((s[v] * w for v, w in zip([*VOTES, *FEATURES], weights)), F.lit(weights[-1])) > 0) & clear

    return accepted


def _named(kind: Kind) -> Callable[[Column], Column]:
    return lambda s: F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))


def personal_spans(documents: DataFrame) -> DataFrame:
    """For every row: doc_id, and arrays base and spans of struct<kind, start, end>.

    base holds the strict spans, by kind (email, ip, card, phone) and start; spans holds these and
    the ones the classifier adds, none of which overlaps another span of its kind or a strict one. Positions count code points,
    end exclusive. A null text is empty and has none; so is an empty table's result. Rows that
    repeat are judged each on its own.
    """
    rows = stored(found_spans(documents), "spans")

    def votes(number: int, kind: Kind) -> Column:
        return F.transform(f"votes_{kind.name}", lambda s: F.struct(F.lit(number).alias("kind"), *[s[v].alias(v) for v in [*VOTES, *FEATURES]]))

    cast = F.explode(F.concat(*[votes(i, k) for i, k in enumerate(KINDS)]))
    counted = rows.select(cast.alias("cast")).select("cast.*").groupBy("kind", *VOTES, *FEATURES).count().collect()
    base, every = [], []
    for i, kind in enumerate(KINDS):
        weights = span_classifier({tuple(r[v] for v in [*VOTES, *FEATURES]): r["count"] for r in counted if r.kind == i})
        own = F.transform(kind.name, _named(kind))
        proposed = F.slice(f"votes_{kind.name}", F.size(kind.name) + 1, F.size(f"votes_{kind.name}") + 1)
        more = F.filter(proposed, _accepted(weights))
        if kind.name == "card":  # Only these may overlap each other.
            more = _apart(more)
        base.append(own)
        every.append(F.array_sort(F.concat(own, F.transform(more, _named(kind)))))
    return rows.select("doc_id", F.concat(*base).alias("base"), F.concat(*every).alias("spans"))
