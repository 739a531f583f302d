"""Finds and removes personal data and secrets in text, with SQL functions only.

E-mail addresses, IP addresses, payment cards and international phone numbers follow fixed
patterns. Other candidates, access keys and phone numbers without a country code, are
judged by weak labelers: one looks at the shape, one for a telling name before the span or
a known beginning, one at the character before it. Expectation-maximisation over all candidates estimates how
far each labeler can be trusted, and its verdicts train the weights that decide on a span.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "local_phone", "secret"]

#: Atomic runs keep matching linear; they change no match, as no run can end before its next part.
#: An address starts at the beginning of its run, or where the address before it ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local_phone": r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "secret": r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
}
#: Characters before a span that labelers may read.
CONTEXT = 24
#: Names that announce a key or a phone number.
NAMES = {
    "secret": "token|secret|password|passwd|api[_ -]?key|access[_ -]?key|private[_ -]?key|bearer|auth",
    "local_phone": "phone|telephone|tel|call|fax|mobile|cell|telefon|téléphone|teléfono",
}
SHAPES = {"secret": r"(?=.*[0-9])(?=.*[A-Za-z])", "local_phone": r"^\(?[2-9]"}
#: Beginnings of keys that services issue.
KNOWN_KEYS = r"^(?:AKIA|ASIA|AIza|ghp_|gho_|github_pat_|glpat-|xox[abp]-|sk-|sk_live_)"
SURROUNDINGS = {"secret": r"""(?:^|[\s=:"'`(,;])$""", "local_phone": r"(?:^|[\s:;,])$"}
#: What the final weights look at besides the three votes.
LONG_SPAN = {"secret": 32, "local_phone": 13}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the check that payment cards carry."""
    length = F.length(digits)

    def weighed(k: Column) -> Column:
        digit = F.substring(digits, length - k, F.lit(1)).cast("int")
        return F.when(k % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), length - 1), F.lit(0), lambda total, k: total + weighed(k)) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """The conditions on a match that its pattern does not state."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_like(part, F.lit("^0*[0-9]{1,3}$")) & (part.cast("decimal(38,0)") <= 255))
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then` of a value that is computed once, however often `then` names it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


#: Long arrays are worked through in blocks, so that time grows little faster than their length.
BLOCK = 64


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, v: total + v)


def _before_each(values: Column, total: Callable[[Column], Column]) -> Column:
    """For each value, the total (a sum or a maximum) of all values before it."""
    def in_blocks(values: Column) -> Column:
        last = F.floor((F.size(values) - 1) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(values, k * BLOCK + 1, BLOCK))

    def totals(blocks: Column) -> Column:
        return _let(F.transform(blocks, lambda block: total(block)), lambda sums: F.flatten(F.transform(
            blocks, lambda block, i: _let(total(F.slice(sums, F.lit(1), i)), lambda start: F.transform(
                block, lambda _, j: total(F.concat(F.array(start), F.slice(block, F.lit(1), j))))))))

    return _let(values, lambda known: F.when(F.size(known) > 0, _let(in_blocks(known), totals)))


def _spans(text: Column, kind: str) -> Column:
    """Spans of a kind, leftmost first: rank, start, end (exclusive, in characters) and votes."""
    pattern = PATTERNS[kind]
    matches = F.filter(F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), F.split(text, pattern, -1).alias("gap")),
        lambda m: m.value.isNotNull())

    def votes(matches: Column, match: Column, i: Column) -> Column:
        if kind not in NAMES:
            return F.lit(0)
        # Matches have ten characters or more, so three of them and the gap fill the context.
        earlier = [F.get(matches, i - k) for k in (3, 2, 1)]
        texts = [F.coalesce(F.right(F.concat(m.gap, m.value), F.lit(CONTEXT)), F.lit("")) for m in earlier]
        before = F.right(F.concat(*texts, F.right(match.gap, F.lit(CONTEXT))), F.lit(CONTEXT))
        signs = [
            F.regexp_like(match.value, F.lit(SHAPES[kind])),
            F.regexp_like(before, F.lit(rf"(?i)\b(?:{NAMES[kind]})\b\W*$")) | F.regexp_like(match.value, F.lit(KNOWN_KEYS)),
            F.regexp_like(before, F.lit(SURROUNDINGS[kind])),
            F.length(match.value) >= LONG_SPAN[kind],
        ]
        return sum((F.when(sign, 1 << k).otherwise(0) for k, sign in enumerate(signs)), F.lit(0))

    def placed(matches: Column) -> Column:
        def span(match: Column, i: Column, before: Column) -> Column:
            start = F.get(before, i) + F.length(match.gap)
            return F.when(_holds(kind, match.value), F.struct(
                start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (start + F.length(match.value)).alias("end"),
                votes(matches, match, i).alias("votes")))

        lengths = F.transform(matches, lambda m: F.length(m.gap) + F.length(m.value))
        return _let(_before_each(lengths, _sum), lambda before: F.transform(matches, lambda m, i: span(m, i, before)))

    return F.array_compact(_let(matches, placed))


def candidates(text: Column) -> Column:
    """All spans that follow a pattern, in order of start and kind.

    Texts without a digit hold only e-mail addresses.
    """
    none = F.expr("cast(array() AS array<struct<start: int, rank: int, end: int, votes: int>>)")
    numeric = F.regexp_like(text, F.lit("[0-9]"))
    found = [F.when(F.contains(text, F.lit("@")) if kind == "email" else numeric, _spans(text, kind)).otherwise(none) for kind in KINDS]
    return F.array_sort(F.concat(*found))


VOTES = 3
SIGNS = 4


@dataclass(frozen=True)
class Weights:
    """Log odds that a candidate is real: a bias, and for each sign its weight if absent or present."""

    bias: float
    signs: tuple[tuple[float, float], ...]

    def odds(self, pattern: int) -> float:
        return self.bias + sum(pair[pattern >> k & 1] for k, pair in enumerate(self.signs))


#: A labeler counts as right in four of five candidates of either sort before any is seen.
RIGHT, WRONG = 4, 1


def _log_odds(counts: Mapping[int, int], real: Mapping[int, float], signs: int) -> Weights:
    """How much each sign tells real candidates from others, given each pattern's chance to be real."""
    def total(side: int, k: int | None = None, present: int = 0) -> float:
        return sum(n * (real[p] if side else 1 - real[p]) for p, n in counts.items() if k is None or p >> k & 1 == present)

    def share(side: int, k: int, present: int) -> float:
        return (total(side, k, present) + (RIGHT if side == present else WRONG)) / (total(side) + RIGHT + WRONG)

    pairs = tuple(tuple(math.log(share(1, k, here) / share(0, k, here)) for here in (0, 1)) for k in range(signs))
    return Weights(math.log((total(1) + 1) / (total(0) + 1)), pairs)


def estimate_weights(counts: Mapping[int, int], rounds: int = 50) -> Weights:
    """Weights from how often each pattern of signs occurs, without any labels.

    The first guess is the majority of the three votes. Each round weighs the labelers by
    how well they agree with the present verdicts and judges the patterns anew.
    """
    real = {p: 0.9 if (p % (1 << VOTES)).bit_count() * 2 > VOTES else 0.1 for p in counts}
    for _ in range(rounds):
        weights = _log_odds(counts, real, VOTES)
        real = {p: 1 / (1 + math.exp(-max(-30.0, min(30.0, weights.odds(p))))) for p in counts}
    return _log_odds(counts, real, SIGNS)


def learn_labelers(docs: DataFrame) -> dict[str, Weights]:
    """Weights for each judged kind, from the candidates in all texts."""
    spans = docs.filter(F.regexp_like("text", F.lit("[0-9]"))).select(F.explode(
        F.concat(*(_spans(F.col("text"), kind) for kind in NAMES))).alias("span"))
    counts: dict[str, dict[int, int]] = {kind: {} for kind in NAMES}
    for row in spans.groupBy("span.rank", "span.votes").count().collect():
        counts[KINDS[row["rank"]]][row.votes] = row["count"]
    return {kind: estimate_weights(found) for kind, found in counts.items()}


def with_spans(docs: DataFrame, weights: Mapping[str, Weights]) -> DataFrame:
    """Adds `personal_data`, the spans of each text with kind, start and end.

    Positions count characters from 0, and ends are exclusive. Spans come in order of start,
    then kind. NULL text has none. A judged span that overlaps one of a fixed pattern is left out.
    """
    real = {(KINDS.index(kind), p) for kind, w in weights.items() for p in range(1 << SIGNS) if w.odds(p) > 0}
    accepted = F.array(*(F.lit(rank << SIGNS | pattern) for rank, pattern in sorted(real))) if real else F.array().cast("array<int>")
    kinds = F.array(*map(F.lit, KINDS))

    def fixed(span: Column) -> Column:
        return span["rank"] < len(BASE_KINDS)

    def kept(found: Column) -> Column:
        # Of the fixed spans before a span the farthest end counts, of those behind it the first start.
        ends = _before_each(F.transform(found, lambda s: F.when(fixed(s), s.end)), F.array_max)
        starts = F.reverse(_before_each(F.reverse(F.transform(found, lambda s: F.when(fixed(s), -s.start))), F.array_max))

        def keep(span: Column, i: Column, near: Column) -> Column:
            free = (F.coalesce(F.get(near.ends, i), F.lit(0)) <= span.start) & F.coalesce(-F.get(near.starts, i) >= span.end, F.lit(True))
            return fixed(span) | F.array_contains(accepted, span["rank"] * (1 << SIGNS) + span.votes) & free

        return _let(F.struct(ends.alias("ends"), starts.alias("starts")), lambda near: F.filter(found, lambda s, i: keep(s, i, near)))

    spans = _let(candidates(F.coalesce("text", F.lit(""))), kept)
    return docs.withColumn("personal_data", F.transform(spans, lambda s: F.struct(
        F.get(kinds, s["rank"]).alias("kind"), s.start.alias("start"), s.end.alias("end"))))


#: Characters in a piece of text. Finding a place in a text takes time in proportion to its distance from the start.
PIECE = 4096


def _cut(pieces: Column, start: Column, end: Column) -> Column:
    """The text from start to end, given in pieces."""
    first, last = F.floor(start / PIECE).cast("int"), F.floor(end / PIECE).cast("int")
    head, tail = F.coalesce(F.get(pieces, first), F.lit("")), F.coalesce(F.get(pieces, last), F.lit(""))
    return F.when(first == last, F.substring(head, start % PIECE + 1, end - start)).otherwise(F.concat(
        F.substring(head, start % PIECE + 1, F.lit(PIECE)), F.array_join(F.slice(pieces, first + 2, F.greatest(last - first - 1, F.lit(0))), ""),
        F.substring(tail, F.lit(1), end % PIECE)))


def redact(docs: DataFrame) -> DataFrame:
    """Replaces the spans in `personal_data` by their kind in angle brackets, and drops the column.

    Of spans that overlap, the first one's kind is told.
    """
    spans = F.col("personal_data")

    def clean(known: Column) -> Column:
        def told(span: Column, i: Column) -> Column:
            at = F.coalesce(F.get(known.before, i), F.lit(0))
            return F.when(span.start >= at, F.concat(_cut(known.pieces, at, span.start), F.lit("<"), F.upper(span.kind), F.lit(">")))

        rest = _cut(known.pieces, F.array_max(F.transform(spans, lambda s: s.end)), F.length("text"))
        return F.concat(F.array_join(F.transform(spans, told), ""), rest)

    known = F.struct(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)).alias("pieces"),
        _before_each(F.transform(spans, lambda s: s.end), F.array_max).alias("before"))
    return docs.withColumn("text", F.when(F.size(spans) > 0, _let(known, clean)).otherwise(F.col("text"))).drop("personal_data")
