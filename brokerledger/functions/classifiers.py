"""The versioned code tables (classifiers) and their live rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerledger.functions.parse import OPEN_END

# Calendar whose periods close the monthly runs.
MAIN_CALENDAR = "Main Monthly Calendar"


def live(classifiers: DataFrame, category: str | None = None) -> DataFrame:
    """Live, latest versions: not removed (removal date open) and last."""
    rows = classifiers.where((F.col("remove_date") == F.lit(OPEN_END)) & F.col("is_last"))
    if category is not None:
        rows = rows.where(F.col("category") == category)
    return rows
