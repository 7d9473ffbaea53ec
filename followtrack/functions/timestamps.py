"""Timestamp text as the service publishes it."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_timestamp(col) -> Column:
    """ISO 8601 text without a zone: ``YYYY-MM-DDTHH:MM:SS`` plus ``.ffffff`` only when the
    fraction of a second is not zero.  NULL stays NULL."""
    text = F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.regexp_replace(text, r"\.000000$", "")


_EPOCH = "1970-01-01 00:00:00"


def epoch_micros(col) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), col)


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds, for zone-less timestamps."""
    return F.timestamp_diff("MICROSECOND", start, end)
