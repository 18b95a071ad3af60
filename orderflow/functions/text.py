"""Text normalization for comparing entity details.

Spark has no Unicode NFKC function, so normalization is a small vectorized
pandas UDF; it touches one column value at a time and keeps no state.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


# Ship this module's functions with the tasks, so executors need not have the
# package installed to run the UDF.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_detail_text(value: str | None) -> str | None:
    """NFKC, case-folded, outer white space removed, inner runs collapsed to one space."""
    if value is None:
        return None
    folded = unicodedata.normalize("NFKC", value).casefold()
    return " ".join(folded.split())


@pandas_udf(StringType())
def _normalize_series(values: pd.Series) -> pd.Series:
    return values.map(normalize_detail_text, na_action="ignore")


def normalized(col: Column) -> Column:
    return _normalize_series(col)

