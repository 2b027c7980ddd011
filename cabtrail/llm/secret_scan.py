"""Finds credentials in texts by known forms and by the entropy of random-looking strings.

Everything runs as built-in column functions.  Long runs of letters, digits and
marks are candidates.  A window slides over each candidate; the character that
leaves and the one that enters update the counts carried from step to step, and
with them the window's Shannon entropy.  Each class of characters has its own threshold, and an
allow-list spares identifiers, numbers and placeholders.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.arrow import quoted
from cabtrail.llm.expressions import let

# Kinds in the order in which spans at one place are listed.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGNMENT = "(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEX_RUN = "[0-9a-f]{32,}"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Longer candidates are cut into overlapping pieces, so that time grows with their length alone.
PIECE = 512
# Counts of the characters from + to z, a few bits each, packed into numbers.
_FIRST, _LAST, _BITS = ord("+"), ord("z"), 5
_PER_NUMBER = 60 // _BITS
# Least bits per character in some window, by the characters a candidate is made of.
HEX_BITS, MIXED_BITS = 3.0, 3.8
ALLOWED = (
    "^[0-9_=+/-]+$",
    "^[A-Za-z_=+/-]+$",
    "^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$",
    "(?i)example|placeholder|dummy|sample",
)
REDACTED = "[SECRET]"


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """Structs (start, kind, end, value) of all matches, in code points.

    The parts between matches and the matches themselves add up to positions.
    """

    def placed(found: Column) -> Column:
        def step(state: Column, k: Column) -> Column:
            start = state.at + F.char_length(F.get(found.gaps, k))
            value = F.get(found.matched, k)
            end = start + F.char_length(value)
            span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), value.alias("value"))
            return F.struct(end.alias("at"), F.concat(state.spans, F.array(span)).alias("spans"))

        begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(found.matched) - 1), begin, step, lambda state: state.spans)

    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matched"), F.split(text, pattern).alias("gaps"))
    return F.when(text.rlike(pattern), let(found, placed)).otherwise(none)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of a string.

    The string has at least ``window`` characters, all from ``+`` to ``z``; a
    window has at most 30.
    """
    weight = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)))
    none = F.array(*[F.lit(0).cast("long")] * (-(-(_LAST - _FIRST + 1) // _PER_NUMBER)))

    def unit(code: Column) -> Column:
        """One occurrence of a character, in the number that counts it."""
        return F.call_function("shiftleft", F.lit(1).cast("long"), (code % _PER_NUMBER) * _BITS)

    def count(counts: Column, code: Column) -> Column:
        own = F.get(counts, F.floor(code / _PER_NUMBER).cast("int"))
        return F.call_function("shiftright", own, (code % _PER_NUMBER) * _BITS).bitwiseAND((1 << _BITS) - 1).cast("int")

    def changed(counts: Column, code: Column, by: int) -> Column:
        return F.transform(counts, lambda c, k: F.when(k == F.floor(code / _PER_NUMBER), c + by * unit(code)).otherwise(c))

    def least_total(codes: Column) -> Column:
        def slide(state: Column, at: Column) -> Column:
            leaves, enters = F.get(codes, at - window), F.get(codes, at)
            out = count(state.counts, leaves)
            left = F.when(at < window, F.struct(state.counts.alias("counts"), state.total.alias("total"))).otherwise(
                F.struct(changed(state.counts, leaves, -1).alias("counts"), (state.total - F.get(weight, out) + F.get(weight, out - 1)).alias("total"))
            )

            def entered(rest: Column) -> Column:
                now = count(rest.counts, enters)
                total = rest.total - F.get(weight, now) + F.get(weight, now + 1)
                least = F.when(at >= window - 1, F.least(state.least, total)).otherwise(state.least)
                return F.struct(changed(rest.counts, enters, 1).alias("counts"), total.alias("total"), least.alias("least"))

            return let(left, entered)

        begin = F.struct(none.alias("counts"), F.lit(0.0).alias("total"), F.lit(math.inf).alias("least"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), begin, slide, lambda state: state.least)

    def least_of_pieces(pieces: Column) -> Column:
        whole = F.transform(pieces, lambda piece, k: F.concat(piece, F.coalesce(F.substring(F.get(pieces, k + 1), 1, window - 1), F.lit(""))))
        codes = lambda piece: F.transform(F.filter(F.split(piece, ""), lambda c: c != ""), lambda c: F.ascii(c) - _FIRST)
        return F.array_min(F.transform(whole, lambda piece: let(codes(piece), least_total)))

    return math.log2(window) - let(F.regexp_extract_all(value, F.lit(f".{{1,{PIECE}}}"), F.lit(0)), least_of_pieces) / window


def _random_looking(span: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed |= span.value.rlike(pattern)
    bits = F.when(span.value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX_BITS).otherwise(MIXED_BITS)
    return F.when(allowed, False).otherwise(window_entropy(span.value) >= bits)


def secret_spans(text: Column) -> Column:
    """All secrets of a text as structs (start, kind, end, value), by start, then kind.

    ``kind`` indexes ``KINDS``; positions are code points, end exclusive.  A
    random-looking string is listed only where no known form covers it.  Null
    and empty texts have none.
    """
    assigned = F.filter(_spans(text, ASSIGNMENT, "assign"), lambda s: F.char_length(F.regexp_extract(s.value, ASSIGNMENT, 2)) >= 8)
    known = F.concat(assigned, _spans(text, ACCESS_KEY, "access"), _spans(text, HEX_RUN, "hex"))

    def with_random(base: Column) -> Column:
        apart = lambda s: ~F.exists(base, lambda b: (b.start < s.end) & (s.start < b.end))
        return F.sort_array(F.concat(base, F.filter(_spans(text, CANDIDATE, "entropy"), lambda s: apart(s) & _random_looking(s))))

    return let(known, with_random)


def scan_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Adds the spans of ``secret_spans``; all other columns stay."""
    return docs.withColumn(into, secret_spans(F.coalesce(F.col(quoted(text)).cast("string"), F.lit(""))))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by ``[SECRET]``; overlapping spans give one mark."""

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state.at + 1, span.start - state.at)
        out = F.when(span.start >= state.at, F.concat(state.out, gap, F.lit(REDACTED))).otherwise(state.out)
        return F.struct(F.greatest(state.at, span.end).alias("at"), out.alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state.out, F.substring(text, state.at + 1, F.char_length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, rest)).otherwise(text)
