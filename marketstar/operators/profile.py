"""Profiles of tables before they are loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Registers of a distinct-value sketch, as a power of two: a standard error of 0.7%.
SKETCH_SIZE = 14


def profile_columns(table: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Rows, NULLs, blank texts and about how many distinct values each column has, from one pass over the table.

    Blank text is empty or holds only spaces. Values are sketched by their hash,
    so every type is treated alike and memory doesn't grow with the table.
    """
    columns = columns or table.columns
    measures = [F.count(F.lit(1)).alias("rows")]
    for i, column in enumerate(columns):
        value = F.col(f"`{column}`")
        blank = F.trim(value) == "" if isinstance(table.schema[column].dataType, T.StringType) else F.lit(False)
        measures += [
            F.count(value).alias(f"filled{i}"), F.count_if(blank).alias(f"blank{i}"),
            F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_SIZE).alias(f"sketch{i}")]
    profiles = [
        F.struct(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.col("rows"),
            (F.col("rows") - F.col(f"filled{i}")).alias("null_rows"), F.col(f"blank{i}").alias("blank_rows"),
            F.coalesce(F.hll_sketch_estimate(f"sketch{i}"), F.lit(0)).alias("distinct_values"))
        for i, column in enumerate(columns)]
    return table.agg(*measures).select(F.inline(F.array(*profiles)))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """``profile_columns`` of several tables by name."""
    return reduce(DataFrame.unionByName, [profile_columns(table, name) for name, table in tables.items()])
