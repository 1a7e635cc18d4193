"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation. The helpers exist because the obvious built-ins
differ in small ways that change results: ``greatest``/``least`` turn a null
into the bound, ``round`` rounds half away from zero, and NaN compares greater
than every number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnLike) -> Column:
    """Treat NaN as missing: NaN becomes null, everything else is unchanged."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clip_lower(c: ColumnLike, lower) -> Column:
    """Raise values below ``lower`` to it; a null stays null."""
    c = col(c)
    return F.when(c < lower, F.lit(lower).cast(c_type_hint(lower))).otherwise(c)


def clip_upper(c: ColumnLike, upper) -> Column:
    """Lower values above ``upper`` to it; a null stays null."""
    c = col(c)
    return F.when(c > upper, F.lit(upper).cast(c_type_hint(upper))).otherwise(c)


def c_type_hint(value) -> str:
    return "bigint" if isinstance(value, int) and not isinstance(value, bool) else "double"


def round_half_even(c: ColumnLike, digits: int) -> Column:
    """Round by scaling and rounding half to even, as NumPy and pandas do.

    ``rint(x * 10^d) / 10^d`` reproduces the array rounding of the scoring
    formulas; ``bround`` rounds the exact decimal value instead and differs on
    values such as 0.545.
    """
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


# Characters trimmed from both ends of delivered text: space, tab, line
# feed, carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\v"

# Readable event times: a date, optionally followed by a space or 'T', a time
# with optional fractional seconds, and an optional 'Z' or +-HH:MM offset.
EVENT_TS_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$"
)


def parse_event_time(c: ColumnLike) -> Column:
    """Parse delivered event-time text into a UTC timestamp.

    Surrounding white space is ignored. A value with an offset is converted
    to UTC, one without is taken as UTC, and a bare date is midnight UTC.
    Anything else, including impossible dates or times and year 0000, is
    null; the row itself is never dropped.

    The text's shape is checked with one regular expression; a readable
    value is then rewritten as an ISO-8601 instant (``T`` separator, explicit
    ``Z`` when no offset is given) and cast, which rejects out-of-range
    months, days, hours, minutes and seconds.
    """
    text = F.trim(col(c), F.lit(WHITE_SPACE))
    bare_date = F.length(text) == 10
    with_time = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substr(text, F.lit(12)))
    has_offset = text.rlike(r"(Z|[+-]\d{2}:\d{2})$")
    iso = (
        F.when(bare_date, F.concat(text, F.lit("T00:00:00Z")))
        .when(has_offset, with_time)
        .otherwise(F.concat(with_time, F.lit("Z")))
    )
    readable = text.rlike(EVENT_TS_PATTERN) & (F.substring(text, 1, 4) != "0000")
    return F.when(readable, iso.try_cast("timestamp"))


def arrival_order() -> list[Column]:
    """Delivery order of feed lines: file arrival, then file id, then line.

    Lines of files missing from the manifest have no arrival time and come
    last.
    """
    return [F.col("arrived_at").asc_nulls_last(), F.col("file_id").asc(), F.col("line_no").asc()]
