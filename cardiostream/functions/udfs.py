"""Named functions for SQL text and a vectorised Python variant.

The jobs use the native expressions of :mod:`cardiostream.functions.parsing`;
these exist for users who call the conversion by name from SQL or want a
Python implementation to compare with.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from .parsing import DAYS_PER_YEAR


@F.pandas_udf(IntegerType())
def age_years_udf(days: pd.Series) -> pd.Series:
    """Whole 365-day years, rounded down; NULL stays NULL (Arrow-batched)."""
    return (days.astype("Int64") // DAYS_PER_YEAR).astype("Int32")


def register_functions(spark: SparkSession) -> None:
    """Register SQL functions ``age_years(days)`` (floor) and ``age_years_trunc(days)``.

    They are SQL-bodied temporary functions, so they stay inside generated code.
    """
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION age_years(days INT)
                  RETURNS INT RETURN CAST(floor(days / {DAYS_PER_YEAR}) AS INT)""")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION age_years_trunc(days INT)
                  RETURNS INT RETURN CAST(days div {DAYS_PER_YEAR} AS INT)""")
