"""Text folding that Spark has no built-in for.

Unicode normalisation (NFC) is not a Spark SQL function, so it runs as an
Arrow-batched pandas UDF. Callers apply it to distinct texts after an
aggregation, so it sees a few thousand values, not every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def folded_name(s: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, lower case; NULL stays NULL."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())
