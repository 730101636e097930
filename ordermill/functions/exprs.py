"""Scalar helpers: exact rounding, time differences, text rules of the web front end."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000

# White space removed by the browser's String.prototype.trim: tab, line tab, form feed,
# no-break space, byte-order mark, every Unicode space separator, and the line breaks
# LF, CR, LINE SEPARATOR and PARAGRAPH SEPARATOR.
JS_WHITESPACE_CLASS = r"[\t\n\x{000B}\f\r\x{00A0}\x{FEFF}\x{2028}\x{2029}\p{Zs}]"
_JS_WHITESPACE_PY = (
    "\t\n\x0b\x0c\r\u00a0\ufeff\u2028\u2029"
    " \u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def idiv(a: Column, b: Column | int) -> Column:
    """Integer division truncating toward zero (SQL `div`)."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def round_div(num: Column, den: int) -> Column:
    """round(num / den) half away from zero, exactly, for integral num and den > 0."""
    mag = idiv(F.abs(num) * 2 + F.lit(den), 2 * den)
    return F.when(num < 0, -mag).otherwise(mag)


def micros_between(start: Column, end: Column) -> Column:
    """end - start in microseconds (exact, sign kept)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def exact_sum(c: Column) -> Column:
    """Sum of integral values without overflow (a 38-digit decimal)."""
    return F.sum(c.cast("decimal(38,0)"))


def sum_micros_to(unit_micros: int, micros: Column, count: Column | None = None) -> Column:
    """An exact sum of microseconds in minutes or hours as a double, optionally divided
    by a count (a mean). Summing exactly first keeps the result independent of the
    order in which partial sums are combined."""
    total = exact_sum(micros).cast("double")
    if count is not None:
        total = total / count.cast("double")
    return total / F.lit(float(unit_micros))


def hours_between(start: Column, end: Column) -> Column:
    """end - start in hours, with fractions."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def hours_one_decimal(micros: Column) -> Column:
    """Hours rounded half away from zero to one decimal, from exact microseconds."""
    return (round_div(micros, MICROS_PER_HOUR // 10) / F.lit(10.0)).cast("double")


def minutes_to_hours_2dp(minutes: Column) -> Column:
    """minutes / 60 rounded half away from zero to two decimals, from exact minutes."""
    return (round_div(minutes.cast("long") * 100, 60) / F.lit(100.0)).cast("double")


def minutes_cost(minutes: Column, rate: int) -> Column:
    """minutes x rate / 60 rounded half away from zero to a whole number."""
    return round_div(minutes.cast("long") * F.lit(int(rate)), 60).cast("long")


def ts_literal(value) -> Column:
    """A timestamp_ntz literal (wall-clock time, no zone) from a datetime or ISO text."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def js_trim(c: Column) -> Column:
    """Trim as the browser does (all Unicode white space and line breaks)."""
    return F.regexp_replace(c, rf"^{JS_WHITESPACE_CLASS}+|{JS_WHITESPACE_CLASS}+$", "")


def js_trim_text(s: str | None) -> str | None:
    """The same trim applied to a parameter on the client side."""
    return None if s is None else s.strip(_JS_WHITESPACE_PY)


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, as the browser counts it (an emoji counts 2)."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def like_contains_pattern(q: str) -> str:
    """Turn a search text into a LIKE pattern matching it anywhere.

    '%' and '_' stay wildcards; a backslash makes the next character literal. Only
    escapes Spark accepts are emitted (a backslash before an ordinary character is
    dropped, a trailing lone backslash becomes a literal backslash).
    """
    out, i = [], 0
    while i < len(q):
        ch = q[i]
        if ch == "\\":
            if i + 1 < len(q):
                nxt = q[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"
