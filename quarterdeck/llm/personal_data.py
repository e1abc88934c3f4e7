"""Finding and masking personal data with Spark's own functions.

Regular expressions propose spans and checksums confirm them: Luhn for card numbers, mod 97
for bank accounts. Words shortly before a span raise its score; a span counts from
``MIN_SCORE`` on. Everything runs inside the JVM.

Positions come from splitting a text at its matches. Texts, gaps and matches are read once
for each kind. Matches are gathered group by group, so the work for a text with very many of them
hardly grows faster than their number.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.5
CONTEXT = 40  # characters before a span in which context words count

GROUP = 64  # items gathered at a time
BLOCK_CHARS = 1024  # a text is masked from blocks of this many characters

_SPAN = "struct<start:int,place:int,end:int,kind:string,score:double>"


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _gathered(items: Column, item_type: str, advance: Callable[[Column, Column], Column], found: Callable[[Column, Column], Column]) -> Column:
    """All of ``found(at, item)``, arrays of ``item_type``, in one array. ``at`` starts as 0 and
    ``advance(at, item)`` gives the next item's.

    Spark copies the state of an aggregation at every step, so a state never holds more than
    one group of results."""
    none = F.array().cast(f"array<{item_type}>")
    groups = F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / GROUP).cast("int")), lambda k: F.slice(items, k * GROUP + 1, F.lit(GROUP)))

    def gather(group, at):
        def add(state, item):
            return F.struct(advance(state["at"], item).alias("at"), F.concat(state["found"], found(state["at"], item)).alias("found"))
        return F.aggregate(group, F.struct(at.alias("at"), none.alias("found")), add, lambda state: state["found"])

    def all_groups(groups):
        starts = F.aggregate(groups, F.array(F.lit(0)), lambda starts, group: F.concat(starts, F.array(F.aggregate(group, F.element_at(starts, -1), advance))))
        return _named(starts, lambda starts: F.flatten(F.transform(groups, lambda group, k: gather(group, starts[k]))))

    return _named(groups, all_groups)


class Kind(NamedTuple):
    """``pattern`` must find each maximal match from its first character on. ``needs`` is a text
    that every match contains, so most texts skip the search."""

    name: str
    pattern: str
    confirm: object = None
    score: float = 1.0
    context: str | None = None
    needs: str | None = None


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(found: Column) -> Column:
    """Whether the digits of a text pass the Luhn check."""
    # Two digits at a time from the right: the second is doubled and its digits are added.
    digits = F.reverse(_digits(found))
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total, place):
        digit = F.substr(digits, place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def mod_97(found: Column) -> Column:
    """Whether an international bank account number leaves 1 when divided by 97."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def add(rest, sign):
        value = F.position(sign, F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ")) - 1
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


# Length of a bank account number by country.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """A number ends where its country says, whatever follows it. Other shapes end with the last
    group that fits."""
    def groups(length):
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (rf"\x20?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")

    known = [rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}{groups(length)}" for length, countries in _IBAN_LENGTHS.items()]
    other = r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

BASE_KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", needs="@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda x: x.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), needs="."),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])", luhn),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: F.length(_digits(x)).between(9, 15), needs="+"),
)
ADDED_KINDS = (
    Kind("iban", _iban_pattern(), mod_97),
    Kind("access_key", r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])"),
    Kind("key", r"(?<![A-Za-z0-9])[0-9a-f]{16,64}(?![A-Za-z0-9])", lambda x: x.rlike("[0-9]") & x.rlike("[a-f]"), 0.3,
         r"(?i)(?:password|passwd|secret|token|key)[^A-Za-z0-9]*$"),
)


def _spans(text: Column, kind: Kind, place: int) -> Column:
    """Confirmed matches of one kind, in order, with their places in code points."""
    # Gaps and matches alternate; the last gap has no match after it.
    pairs = F.arrays_zip(F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)))
    none = F.array().cast(f"array<{_SPAN}>")

    def end_of(at, pair):
        return at + F.length(pair["0"]) + F.coalesce(F.length(pair["1"]), F.lit(0))

    def confirmed(at, pair):
        gap, found = pair["0"], pair["1"]
        score = F.lit(kind.score)
        if kind.context:
            near = F.right(gap, F.lit(CONTEXT))
            score = score + F.when(near.rlike(kind.context), 0.6).otherwise(0.0)
        good = found.isNotNull() & (score >= MIN_SCORE)
        good = good & kind.confirm(found) if kind.confirm else good
        span = F.struct((at + F.length(gap)).alias("start"), F.lit(place).alias("place"), end_of(at, pair).alias("end"),
                        F.lit(kind.name).alias("kind"), score.alias("score"))
        return F.when(good, F.array(span)).otherwise(none)

    found = _named(pairs, lambda pairs: _gathered(pairs, _SPAN, end_of, confirmed))
    return F.when(F.contains(text, F.lit(kind.needs)), found).otherwise(none) if kind.needs else found


def find_personal_data(docs: DataFrame, text_column: str = "text", kinds: tuple[Kind, ...] = BASE_KINDS + ADDED_KINDS,
                       into: str = "spans") -> DataFrame:
    """All columns of ``docs`` and ``into``: an array of (start, place, end, kind, score), sorted
    by start and then by the order of ``kinds``. Positions count code points, the end is
    exclusive. A null or empty text has no spans; repeated rows are handled alike."""
    text = F.coalesce(docs[text_column], F.lit(""))
    found = [_spans(text, kind, place) for place, kind in enumerate(kinds)]
    return docs.withColumn(into, F.array_sort(F.concat(*found)))


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets. Of overlapping spans the
    first one names the place and all their characters go."""
    def masked(blocks):
        def between(start, end):
            near = F.slice(blocks, F.floor(start / BLOCK_CHARS).cast("int") + 1, F.floor((end - start) / BLOCK_CHARS).cast("int") + 2)
            return F.substr(F.array_join(near, ""), start % BLOCK_CHARS + 1, end - start)

        def parts(at, span):
            return F.when(span["start"] >= at, F.array(between(at, span["start"]), F.concat(F.lit("["), span["kind"], F.lit("]")))).otherwise(F.array().cast("array<string>"))

        last = F.array_max(F.transform(spans, lambda span: span["end"]))
        return F.concat(F.array_join(_gathered(spans, "string", lambda at, span: F.greatest(at, span["end"]), parts), ""), F.substr(text, last + 1))

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _named(blocks, masked)).otherwise(text)
