"""Final output projection for the named queries."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

_DECIMAL_PATTERN = re.compile(r"decimal\(\d+,\d+\)")


def result(df: DataFrame, columns: str) -> DataFrame:
    """Select the space-separated ``columns`` from ``df``, casting decimals to doubles."""
    decimal_types = {
        name: dtype for name, dtype in df.dtypes if _DECIMAL_PATTERN.search(dtype)
    }
    cast_types = {
        name: _DECIMAL_PATTERN.sub("double", dtype)
        for name, dtype in decimal_types.items()
    }
    return df.select(
        *[
            col(name).cast(cast_types[name]) if name in cast_types else name
            for name in columns.split()
        ]
    )
