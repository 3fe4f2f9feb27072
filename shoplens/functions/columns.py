"""Scalar column functions.

All of them are compositions of Spark's built-in expressions, so they run
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The product groups that belong to the academy; matched exactly, case and
# spaces included.
ACADEMY_GROUPS = ("Akademie1990", "AKADEMIE", "Akademie 3750")

# Text forms of dates in the payment export: day first with dots or slashes, or year first.
DATE_SHAPE = (r"^(?:[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}(?: [0-9]{1,2}:[0-9]{2}(?::[0-5][0-9])?)?"
              r"|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
              r"|[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-5][0-9])?)$")

# Segment labels in rule order (first match wins).
SEGMENTS = (
    "New Customers",
    "Champions",
    "Loyal Customers",
    "Potential Loyalist",
    "Needs Attention",
    "At Risk",
    "Others",
)

# Unicode white space at either end (spaces, tabs, no-break spaces, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wall_time(value) -> Column:
    """A ``timestamp_ntz`` literal for a wall time (a naive ``datetime`` or ``date``).

    Built from text, so neither the Python process's zone nor the session's
    zone can shift it.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else f"{value.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def trim_unicode(col: Column | str) -> Column:
    """Strip surrounding Unicode white space; Spark's ``trim`` only strips spaces."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def normalize_email(col: Column | str) -> Column:
    """Customer key: surrounding white space removed, then lower-cased.

    A blank address becomes ``''`` and stays a customer of its own.
    """
    return F.lower(trim_unicode(col))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def parse_dayfirst(col: Column | str) -> Column:
    """Read day-first payment dates (``03.04.2024`` is 3 April) as ``timestamp_ntz``.

    The numbers of a readable date are put together as a wall time, whatever the session's
    zone; impossible dates such as ``31.02.2024`` and any other text give null.
    """
    def wall(part: Column) -> Column:
        number = [F.coalesce(F.get(part, F.lit(i)).cast("int"), F.lit(0)) for i in range(6)]
        iso = F.length(part[0]) == 4
        return F.try_make_timestamp_ntz(F.when(iso, number[0]).otherwise(number[2]), number[1],
                                        F.when(iso, number[2]).otherwise(number[0]), *number[3:5],
                                        number[5].cast("decimal(16,6)"))

    return _with(trim_unicode(col), lambda text: F.when(text.rlike(DATE_SHAPE), _with(F.split(text, "[^0-9]"), wall)))


def utc_time(instant: Column | str) -> Column:
    """The UTC wall time of an instant.

    It is counted from 1970, so hours that the session's zone skips or repeats stay apart.
    """
    since = F.unix_micros(_c(instant)).cast("decimal(20,0)") * F.lit("0.000001").cast("decimal(7,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=since.cast("decimal(18,6)"))


def parse_api_timestamp(col: Column | str, tz: str = "UTC") -> Column:
    """ISO-8601 instant text (``Z`` or an offset) to the wall time in ``tz``.

    Casting ISO text straight to ``timestamp_ntz`` would drop its offset.
    """
    utc = utc_time(F.try_to_timestamp(_c(col)))
    return utc if tz == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def flag_product_group(col: Column | str, groups: Sequence[str] = ACADEMY_GROUPS) -> Column:
    """True for the academy product groups (exact match); null counts as false."""
    return F.coalesce(_c(col).isin(list(groups)), F.lit(False))


def rfm_code(r: Column | str, f: Column | str, m: Column | str) -> Column:
    """Three-digit RFM code such as ``431``."""
    return F.concat(_c(r).cast("string"), _c(f).cast("string"), _c(m).cast("string"))


def rfm_segment(recency: Column | str, frequency: Column | str, r: Column | str,
                f: Column | str, m: Column | str, new_days: int = 71) -> Column:
    """Name the segment by the first matching rule, else ``Others``.

    ``recency`` and ``frequency`` are raw values, ``r``, ``f`` and ``m`` scores.
    """
    rec, freq, r, f, m = map(_c, (recency, frequency, r, f, m))
    return (
        F.when((rec <= new_days) & (freq == 1), SEGMENTS[0])
        .when((freq > 4) & (r == 4) & (f == 4) & (m >= 3), SEGMENTS[1])
        .when((freq >= 4) & (r >= 3) & (f >= 3) & (m >= 2), SEGMENTS[2])
        .when((freq >= 2) & (r >= 2) & (f >= 2) & (m >= 2), SEGMENTS[3])
        .when((freq >= 1) & (r <= 2) & (f >= 2) & (m >= 2), SEGMENTS[4])
        .when((r == 1) & (f <= 2) & (m <= 2), SEGMENTS[5])
        .otherwise(SEGMENTS[6])
    )


def churn_flag(recency: Column | str, days: int = 90) -> Column:
    """1 when the last purchase lies strictly more than ``days`` days back."""
    return (_c(recency) > days).cast("int")


def expected_lifespan(flag: Column | str, active: float = 1.5, churned: float = 0.5) -> Column:
    """Expected customer lifespan in years from the churn flag."""
    return F.when(_c(flag) == 0, F.lit(active)).otherwise(F.lit(churned))


def clv(aov: Column | str, frequency: Column | str, lifespan: Column | str) -> Column:
    """Simple lifetime value: AOV x order count x lifespan, not discounted."""
    return _c(aov) * _c(frequency).cast("double") * _c(lifespan)


def order_tags(col: Column | str) -> Column:
    """Order tags joined with no separator."""
    return F.array_join(_c(col), "")


def product_tags(col: Column | str) -> Column:
    """Product tags joined with comma and space."""
    return F.array_join(_c(col), ", ")


def sku_pack_size(sku: Column | str) -> Column:
    """Pack size hidden in a SKU: the digits after its last dash, else 1.

    ``A-007`` is 7, ``A-0`` is 0, ``A-6X`` and a null SKU are 1.  ``\\z``
    anchors at the true end, where ``$`` would also accept a trailing newline.
    """
    digits = F.regexp_extract(_c(sku), r"-([0-9]+)\z", 1)
    return F.coalesce(digits.try_cast("long"), F.lit(1).cast("long"))


def to_whole_number(col: Column | str) -> Column:
    """Whole number, rounding half to even (12.5 -> 12, 13.5 -> 14); unreadable is null."""
    return F.bround(_c(col).try_cast("double"), 0).try_cast("long")


def total_quantity(quantity_text: Column | str, sku: Column | str) -> Column:
    """Units including the pack size: pack x quantity.

    An unreadable quantity counts as one pack; a missing quantity stays null.
    """
    q = _c(quantity_text)
    return F.when(q.isNotNull(), sku_pack_size(sku) * F.coalesce(to_whole_number(q), F.lit(1)))


def decimal_comma(col: Column | str) -> Column:
    """Money text with every ``.`` replaced by ``,``, kept as text; null stays null."""
    return F.translate(_c(col), ".", ",")


def to_currency(col: Column | str) -> Column:
    """Money text (dot or comma decimal) to ``decimal(19,4)``, rounding half to even."""
    text = F.translate(_c(col), ",", ".")
    return F.bround(text.try_cast("decimal(38,10)"), 4).try_cast("decimal(19,4)")
