"""Shared parameter handling of the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ..operators.places import newest_complete_date
from ..sources.tables import DEFAULT_LOCALE, as_date, read_blocks, read_places


def date_or_newest(spark: SparkSession, root: str, date=None, locale: str = DEFAULT_LOCALE) -> dt.date | None:
    """``date`` itself, or the newest date with block rows and place rows of ``locale``."""
    if date is not None:
        return as_date(date)
    return newest_complete_date(read_blocks(spark, root), read_places(spark, root), locale)


def two_newest(df, date_col: str = "snapshot_date") -> tuple[dt.date | None, dt.date | None]:
    """The second-newest and newest distinct dates of a table (two scalars)."""
    rows = df.select(date_col).distinct().orderBy(F.col(date_col).desc()).limit(2).collect()
    dates = sorted(r[0] for r in rows)
    if not dates:
        return None, None
    if len(dates) == 1:
        return dates[0], dates[0]
    return dates[0], dates[1]
