"""Column expressions that clean and derive transfer fields.

Every function here maps Columns to a Column, so the whole cleaning step stays
inside Catalyst expressions and whole-stage code generation (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar origin of the day numbers in txn_date and event_date: day 0 is this
# midnight, so day 1 is 2 January 2020.
BASE_DATE = "2020-01-01 00:00:00"

# Category values that mean "unknown" in the source, and the code they become.
UNKNOWN_TEXT = "UNK"
UNKNOWN_CODE = "-1"

# Night runs from 22:00 up to (not including) 06:00.
NIGHT_START_HOUR = 22
NIGHT_END_HOUR = 6

# Added to a mean before dividing by it, so a zero mean does not divide by zero.
RATIO_EPSILON = 1e-5

# Unicode white space characters (tab to carriage return, space, next line,
# no-break space, ogham space, the U+2000 to U+200A spaces, line and paragraph
# separators, narrow no-break, medium mathematical and ideographic spaces).
UNICODE_SPACES = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A finite number written plainly or in exponent notation: 12, 12.5, .5, 1e3.
_NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Time of day as HH:MM:SS; the hour may run past 23, minutes and seconds may not.
# Patterns end in \z, not $, so a trailing line break does not match.
_TIME_TEXT = r"^([0-9]{2}):([0-5][0-9]):([0-5][0-9])\z"


def strip_key(c: Column) -> Column:
    """Account key with edge white space removed; null when null or empty.

    Case is kept: keys compare case-sensitively. ``trim`` is not enough because
    it leaves tabs and ideographic spaces.
    """
    return F.nullif(F.btrim(c.cast("string"), F.lit(UNICODE_SPACES)), F.lit(""))


def normalize_unknown(c: Column) -> Column:
    """Null or exactly 'UNK' becomes '-1'; any other text is kept as it is."""
    s = c.cast("string")
    return F.coalesce(F.when(s != F.lit(UNKNOWN_TEXT), s), F.lit(UNKNOWN_CODE))


def is_unknown_code(c: Column) -> Column:
    """1 when a cleaned category code is the unknown code, else 0."""
    return F.when(c == F.lit(UNKNOWN_CODE), 1).otherwise(0)


def finite_amount(c: Column) -> Column:
    """Amount text as a finite double, or null when it is not a plain number."""
    s = c.cast("string")
    v = F.when(s.rlike(_NUMBER_TEXT), s.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def parse_amount(c: Column) -> Column:
    """Amount text as a finite double, 0.0 for anything else.

    Null, empty, words, 'NaN', thousands separators and overflow all give 0.0,
    so a bad amount still counts as a transfer of nothing.
    """
    return F.coalesce(finite_amount(c), F.lit(0.0))


def time_parts(c: Column) -> tuple[Column, Column, Column, Column]:
    """(valid, hour, minute, second) of an HH:MM:SS text; parts are ints."""
    s = c.cast("string")
    valid = F.coalesce(s.rlike(_TIME_TEXT), F.lit(False))

    def part(pos: int) -> Column:
        # Only read once the pattern has matched, so the slice is two digits.
        return F.substring(s, pos, 2).try_cast("int")

    return valid, part(1), part(4), part(7)


def base_timestamp() -> Column:
    """The calendar origin as a zone-free timestamp."""
    return F.lit(BASE_DATE).cast("timestamp_ntz")


def txn_timestamp(day: Column, time_text: Column) -> Column:
    """Origin plus ``day`` days plus the HH:MM:SS offset; null for bad time text.

    Hours past 23 roll into the next day ('25:00:00' is 01:00 a day later).
    The result has no time zone, so daylight saving cannot shift a span.
    """
    valid, h, m, s = time_parts(time_text)
    seconds = day.cast("long") * 86400 + h * 3600 + m * 60 + s
    return F.when(valid, F.timestamp_add("SECOND", seconds, base_timestamp()))


def txn_hour(ts: Column, time_text: Column) -> Column:
    """The hour field when it is 0-23 and the timestamp is valid, else null."""
    _, h, _, _ = time_parts(time_text)
    return F.when(ts.isNotNull() & (h <= 23), h)


def is_night(hour: Column) -> Column:
    """1 for hours 22, 23 and 0-5; 0 otherwise, a null hour included."""
    night = (hour >= NIGHT_START_HOUR) | (hour < NIGHT_END_HOUR)
    return F.when(night, 1).otherwise(0)


def active_days(first: Column, last: Column) -> Column:
    """Whole 24-hour periods from first to last, plus 1; 0 without timestamps.

    This is elapsed time, not calendar days: 23:00 to 01:00 next day gives 1.
    """
    return F.when(first.isNull(), F.lit(0).cast("long")).otherwise(
        F.timestamp_diff("DAY", first, last).cast("long") + 1
    )


def per_day(count: Column, days: Column) -> Column:
    """count / days, 0.0 when days is 0."""
    return F.when(days == 0, F.lit(0.0)).otherwise(count.cast("double") / days)


def relative_to_mean(value: Column, mean: Column, eps: float = RATIO_EPSILON) -> Column:
    """value / (mean + eps), 0.0 if that cannot be computed."""
    return F.coalesce(F.try_divide(value, mean + F.lit(eps)), F.lit(0.0))


def safe_share(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0.0 on a zero denominator."""
    return F.coalesce(
        F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0)
    )


def row_hashes(names: list[str]) -> list[Column]:
    """Two 64-bit hashes of a row; together they tell different rows apart, nulls and their places included."""
    parts = [x for c in names for x in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(F.lit(seed), *parts) for seed in (1, 2)]


def epoch_seconds(ts: Column) -> Column:
    """A zone-free timestamp as whole seconds since the start of 1970."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
