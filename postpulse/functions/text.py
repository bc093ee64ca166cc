"""Text renderings: window bounds, capture stamps and two-decimal metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Window bounds are exported as UTC text in this form.
BOUND_FORMAT = "yyyy-MM-dd HH:mm:ss"


def bound_text(ts: Column) -> Column:
    """Window bound as 'yyyy-MM-dd HH:mm:ss' (session zone, pinned to UTC)."""
    return F.date_format(ts, BOUND_FORMAT)


def parse_bound(text: Column) -> Column:
    """Inverse of :func:`bound_text`."""
    return F.to_timestamp(text, BOUND_FORMAT)


def iso_capture_text(ts: Column) -> Column:
    """A capture time as 'yyyy-MM-ddTHH:mm:ss.ffffff', leaving out the dot and
    fraction when the fraction is zero (the form an ISO clock stamp takes)."""
    full = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def two_decimals(x: Column, suffix: str = "") -> Column:
    """Correctly rounded two-decimal text of a double ('nan' for NULL).

    ``format_number`` with a pattern rounds the exact binary value half to
    even, so 0.125 gives '0.12' and 2.675 gives '2.67', and it adds no
    thousands separators.
    """
    rendered = F.call_function("format_number", x, F.lit("0.00"))
    if suffix:
        rendered = F.concat(rendered, F.lit(suffix))
    return F.coalesce(rendered, F.lit("nan"))
