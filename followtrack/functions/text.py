"""Text helpers for comparing handles."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's helpers to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Unicode-aware white space at either end of a string.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col) -> Column:
    """Remove white space (Unicode-aware) at both ends."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def loose_handle(col) -> Column:
    """A handle trimmed at both ends and lower-cased, for spotting near-miss requests."""
    return F.lower(strip_space(col))


def is_blank(col) -> Column:
    """True when the text is empty or only white space."""
    return col.rlike(r"(?U)^\s*$")


@F.pandas_udf(StringType())
def normalized_handle(names: pd.Series) -> pd.Series:
    """NFC form, white space removed at both ends, lower case.  Spark has no Unicode
    normalisation function, so this small helper runs on Arrow batches."""
    return names.str.normalize("NFC").str.strip().str.lower()
