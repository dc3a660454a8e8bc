"""Sort keys with explicit NULL placement.

Reports always state where NULLs go: a descending measure puts NULL first, an
ascending name puts NULL last.  Strings compare by their UTF-8 bytes, which
is Spark's default collation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def desc(name: str) -> Column:
    return F.col(name).desc_nulls_first()


def asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()
