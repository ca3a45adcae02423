"""Strict ISO-8601 UTC text to timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss, a dot, one to six fraction digits, then Z.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z$"


def iso_utc(text: Column) -> Column:
    """The UTC instant of ``text`` in the strict form above, else null.

    The fraction is padded to six digits and parsed with its ``Z`` offset, so
    the instant does not depend on the session time zone.  Text without a
    fraction, with ``+00:00``, without a zone, or naming an impossible date
    gives null.
    """
    fraction = F.rpad(F.regexp_extract(text, r"\.(\d{1,6})Z$", 1), 6, "0")
    padded = F.concat(F.substring(text, 1, 19), F.lit("."), fraction, F.lit("Z"))
    parsed = F.try_to_timestamp(padded, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"))
    return F.when(text.rlike(ISO_UTC_PATTERN), parsed)
