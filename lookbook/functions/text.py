"""Unicode name normalisation, the one per-row Python helper.

Spark SQL has no Unicode normalisation (NFC) or full case folding, so a
vectorised pandas UDF applies Python's ``unicodedata`` to Arrow batches.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's functions to Python workers by value, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _normal_form(name):
    if name is None:
        return None
    text = " ".join(unicodedata.normalize("NFC", name).split()).casefold()
    return text or None


@F.pandas_udf(StringType())
def _normalise(names: pd.Series) -> pd.Series:
    return names.map(_normal_form, na_action="ignore")


def name_key(name) -> Column:
    """NFC, trimmed, inner white space collapsed, case-folded; empty gives null."""
    return _normalise(F.col(name) if isinstance(name, str) else name)
