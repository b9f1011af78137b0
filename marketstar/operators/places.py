"""Customer cities under one spelling."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tidy_spaces(text: Column) -> Column:
    """No white space at the ends, one space for each run of it within; text without anything else is NULL."""
    tidy = F.trim(F.regexp_replace(text, r"[ \t\n\r]+", " "))
    return F.when(tidy != "", tidy)


def merge_place_spellings(raw_customers: DataFrame) -> DataFrame:
    """Customers of every city, whatever its case, white space and Unicode form, and the spellings merged.

    Accents and punctuation tell cities apart. NULL is a state or city of its
    own. An account that is listed in two cities counts in each.
    """
    @F.pandas_udf("string")
    def composed(text: pd.Series) -> pd.Series:
        return text.str.normalize("NFC")

    rows = raw_customers.select("customer_state", "customer_city", "customer_id").distinct()
    return rows.select(
        composed(F.upper(tidy_spaces(F.col("customer_state")))).alias("_state"),
        composed(F.lower(tidy_spaces(F.col("customer_city")))).alias("_city"),
        "customer_id", F.struct("customer_state", "customer_city").alias("_stored"),
    ).groupBy("_state", "_city").agg(
        F.countDistinct("customer_id").alias("customers"), F.countDistinct("_stored").alias("spellings"),
    ).withColumnsRenamed({"_state": "customer_state", "_city": "customer_city"})
