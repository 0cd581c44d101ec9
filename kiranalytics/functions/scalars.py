"""Column expressions for the feed rules.

Every function here takes and returns ``pyspark.sql.Column`` objects built
from built-in Spark functions, so they stay inside whole-stage code
generation and never round-trip through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kiranalytics import config

# White space as the feeds use it: spaces, tabs, line breaks and the other
# Unicode space characters.
_WS = r"(?U)\s"

# The same characters, listed: trimming by a list is several times faster than by a pattern.
_WS_CHARS = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip leading and trailing white space (not only blanks, as ``trim`` does)."""
    return F.trim(_col(c), F.lit(_WS_CHARS))


def blank_to_empty(c) -> Column:
    """Trimmed text with null read as the empty string."""
    return F.coalesce(trim_ws(c), F.lit(""))


def normalize_mobile(c) -> Column:
    """Normalize a raw mobile number to the 10-digit join key, or null.

    All characters but ASCII digits are removed. Ten digits starting 6-9 are
    kept. Twelve or thirteen digits starting with the country code 91 lose the
    code and are kept without further checks (so 13 digits give 11).
    """
    digits = F.regexp_replace(F.coalesce(_col(c), F.lit("")), r"[^0-9]", "")
    n = F.length(digits)
    return (
        F.when((n == 10) & digits.rlike(r"^[6-9]"), digits)
        .when(n.isin(12, 13) & digits.startswith("91"), F.substring(digits, 3, 11))
        .otherwise(F.lit(None).cast("string"))
    )


# Accepted order time layouts, tried in this order. Years have four digits,
# other fields one or two, and the fraction one to six.
TIME_LAYOUTS = (
    ("ymd_t_hms", r"^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}$"),
    ("ymd_hms", r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"),
    ("ymd", r"^\d{4}-\d{1,2}-\d{1,2}$"),
    ("dmy_dash_hms", r"^\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}:\d{1,2}$"),
    ("dmy_slash_hms", r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}$"),
    ("ymd_t_hms_frac", r"^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}$"),
)


def time_layout(t) -> Column:
    """Name of the first accepted layout that trimmed text ``t`` matches as a whole, or null."""
    t = _col(t)
    layout = F.lit(None).cast("string")
    for name, pattern in reversed(TIME_LAYOUTS):
        layout = F.when(t.rlike(pattern), F.lit(name)).otherwise(layout)
    return layout


def time_parts(t) -> Column:
    """The numeric fields of a time text, split at its separators; the seventh is the fraction of a second.

    ``transform`` also ends Spark's fused code here. Without it, validation becomes one method
    that is too long for the JVM to compile, and takes twice as long.
    """
    return F.transform(
        F.split(_col(t), r"[-/T:. ]"),
        lambda field, i: F.when(i < 6, field).otherwise(F.concat(F.lit("0."), field)).try_cast("decimal(10,6)"),
    )


def time_from_parts(layout, parts) -> Column:
    """Build a ``timestamp_ntz`` from :func:`time_layout` and :func:`time_parts`, or null.

    The date must exist, hours run to 23 and minutes and seconds to 59.
    """
    layout = _col(layout)
    parts = _col(parts)

    def part(i):
        return F.try_element_at(parts, F.lit(i)).cast("int")

    day_first = layout.isin("dmy_dash_hms", "dmy_slash_hms")
    year = F.when(day_first, part(3)).otherwise(part(1))
    day = F.when(day_first, part(1)).otherwise(part(3))
    month = part(2)
    has_time = layout != "ymd"
    hour = F.when(has_time, part(4)).otherwise(F.lit(0))
    minute = F.when(has_time, part(5)).otherwise(F.lit(0))
    second = F.when(has_time, part(6)).otherwise(F.lit(0))
    fraction = F.coalesce(F.try_element_at(parts, F.lit(7)), F.lit(0))
    seconds = (second.cast("decimal(8,6)") + fraction).cast("decimal(8,6)")
    valid = layout.isNotNull() & (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(
        valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds)
    ).otherwise(F.lit(None).cast("timestamp_ntz"))


def parse_order_time(c) -> Column:
    """Parse a raw order time into ``timestamp_ntz`` by the accepted layouts, or null.

    The text is trimmed and must match one layout as a whole. The date must
    exist, hours run to 23 and minutes and seconds to 59. Zone suffixes are
    not accepted and no zone conversion is done. On large inputs prefer
    :func:`with_parsed_time`, which evaluates each step once per row.
    """
    t = trim_ws(c)
    return time_from_parts(time_layout(t), time_parts(t))


def with_parsed_time(df, src: str, out: str):
    """Add column ``out`` = :func:`parse_order_time` of ``src``, one step per projection.

    Each intermediate (trimmed text, layout, fields) is its own column, so the
    optimizer keeps them as separate projections instead of repeating the
    regular expressions inside one large expression.
    """
    tmp = f"__{out}"
    return (
        df.withColumn(f"{tmp}_t", trim_ws(src))
        .withColumn(f"{tmp}_layout", time_layout(f"{tmp}_t"))
        .withColumn(f"{tmp}_parts", time_parts(f"{tmp}_t"))
        .withColumn(out, time_from_parts(f"{tmp}_layout", f"{tmp}_parts"))
        .drop(f"{tmp}_t", f"{tmp}_layout", f"{tmp}_parts")
    )


# An optional leading minus, digits, at most one decimal point, at least one digit.
_NUMBER = r"^-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"


def number_text(c) -> Column:
    """Keep only ASCII digits, '.' and '-' of a raw number text."""
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), r"[^0-9.\-]", "")


def parse_decimal(c, scale: int = 10) -> Column:
    """Lenient number parse to ``decimal(38, scale)``; null when nothing parses.

    This keeps the feed's rule even where it misreads text: 'Rs. 1,200' gives
    0.12 and '1e3' gives 13.
    """
    s = number_text(c)
    return F.when(s.rlike(_NUMBER), s.try_cast(f"decimal(38,{scale})"))


def parse_number(c, default: float = 0.0) -> Column:
    """Lenient number parse to double, with ``default`` for unparsable text."""
    s = number_text(c)
    return F.coalesce(F.when(s.rlike(_NUMBER), s.try_cast("double")), F.lit(float(default)))


def to_money(c) -> Column:
    """Round a decimal half-even to two places as ``decimal(18,2)``."""
    return F.bround(c, 2).try_cast("decimal(18,2)")


def clean_name(c) -> Column:
    """Collapse white space and capitalize each word; null under two characters.

    Hyphens and apostrophes do not start a new word: 'mary-jane  o'NEIL'
    becomes 'Mary-jane O'neil'.
    """
    t = trim_ws(c)
    words = F.split(t, rf"{_WS}+")
    cap = F.transform(
        words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))
    )
    return F.when(F.length(t) >= 2, F.array_join(cap, " "))


def mask_value(c, mask_char: str = "*") -> Column:
    """Keep the first two and last two characters and mask the rest.

    Values under four characters are masked whole; null or empty gives ''.
    """
    v = _col(c)
    n = F.length(v)
    return (
        F.when(v.isNull() | (n == 0), F.lit(""))
        .when(n < 4, F.repeat(F.lit(mask_char), n))
        .otherwise(F.concat(F.left(v, F.lit(2)), F.repeat(F.lit(mask_char), n - 4), F.right(v, F.lit(2))))
    )


def sku_category(c) -> Column:
    """Category from the first character after the SKU prefix, or null."""
    s = _col(c)
    digit = F.substring(s, len(config.SKU_PREFIX) + 1, 1)
    out = F.lit(None).cast("string")
    for key, name in reversed(list(config.SKU_CATEGORIES.items())):
        out = F.when(digit == key, F.lit(name)).otherwise(out)
    return F.when(s.startswith(config.SKU_PREFIX), out)


def elapsed_days(later, earlier) -> Column:
    """Whole 24-hour periods from ``earlier`` to ``later``, rounded down.

    23 hours give 0, 24 hours 1 and -5 hours -1, unlike ``datediff``, which
    counts calendar-date changes.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def month_period(c) -> Column:
    """'yyyy-MM' of a timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def month_name(c) -> Column:
    """Full English month name of a timestamp, such as 'July'."""
    return F.date_format(_col(c), "MMMM")


def std_from_moments(n, s1, s2) -> Column:
    """Sample standard deviation from a count, a sum and a sum of squares.

    Lets callers aggregate in two levels (first by a fine key, then by a coarse
    one) so that a hot key never lands whole in one task. Null when n < 2.
    """
    n_d = _col(n).cast("double")
    s1_d = _col(s1).cast("double")
    s2_d = _col(s2).cast("double")
    # The difference is taken in exact decimals, so that equal amounts give 0; doubles serve beyond their range.
    total = _col(s1).try_cast("decimal(18,2)")
    exact = F.try_subtract(_col(s2).try_cast("decimal(25,4)") * _col(n).try_cast("decimal(12,0)"), total * total)
    var = F.coalesce(exact.cast("double"), s2_d * n_d - s1_d * s1_d) / (n_d * (n_d - 1))
    return F.when(_col(n) >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def pct_change(current, previous) -> Column:
    """100 x (current / previous - 1); null when previous is zero."""
    p = _col(previous).cast("double")
    return F.when(p != 0, (F.lit(100.0) * (_col(current).cast("double") / p - 1)))


def safe_ratio(num, den, default=None) -> Column:
    """num / den as double, ``default`` when den is zero or null."""
    d = _col(den).cast("double")
    out = F.when(d != 0, _col(num).cast("double") / d)
    return out if default is None else F.coalesce(out, F.lit(float(default)))
