"""Text normalization of place names.

Spark has no Unicode normalization function, so the two normalizers are
small Arrow-batched pandas UDFs; everything around them stays native.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _clean(value):
    if value is None:
        return None
    text = " ".join(unicodedata.normalize("NFC", value).split())
    return text or None


def _key(value):
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    text = " ".join(stripped.casefold().split())
    return text or None


@pandas_udf(StringType())
def clean_name(names: pd.Series) -> pd.Series:
    """NFC form, trimmed, inner white-space runs as one space; blank becomes null."""
    return names.map(_clean, na_action="ignore").astype(object).where(names.notna(), None)


@pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Comparison key of a name: NFKD, combining marks removed, case-folded, spaces collapsed."""
    return names.map(_key, na_action="ignore").astype(object).where(names.notna(), None)


WHITE_SPACE = r"[\s\p{Z}]"


def is_blank(col) -> F.Column:
    """A string that is empty or only white space (null is not blank)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.regexp_replace(c, WHITE_SPACE, "") == "")
