"""Part a star into the rows that keep every key constraint and the rows that break one.

Parents are judged before their children, and children only count parents that
were accepted: the lines of a refused order are refused with it. Of several rows
that share a primary key one is accepted. Which one is fixed by row numbers that
the caller has stored with the rows, so every reader sees the same choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.operators.quality import FOREIGN_KEYS, PRIMARY_KEYS

ROW, BROKEN = "row_number", "broken_constraint"
#: References that a row must have: an order line without an order is no line.
REQUIRED = ("fact_order_items_order_fk",)


def judge_references(rows: DataFrame, name: str, accepted: dict[str, DataFrame]) -> DataFrame:
    """``rows`` of star table ``name`` with the first reference that each breaks, or NULL.

    ``accepted`` holds the accepted rows of the parent tables.
    """
    judged = rows.withColumn(BROKEN, F.lit(None).cast("string"))
    for constraint, table, key, parent in FOREIGN_KEYS:
        if table != name:
            continue
        parents = accepted[parent].select(F.col(key).alias("_parent"))
        judged = judged.join(parents, judged[key] == parents["_parent"], "left")
        missing = F.col("_parent").isNull()
        if constraint not in REQUIRED:
            missing &= F.col(key).isNotNull()
        judged = judged.withColumn(BROKEN, F.coalesce(BROKEN, F.when(missing, F.lit(constraint)))).drop("_parent")
    return judged


def judge_keys(judged: DataFrame, name: str) -> DataFrame:
    """Rows of ``judge_references`` that also name the primary key, where they break that.

    The rows carry a stored number in ``row_number`` and are read twice, so they
    are stored with their broken references. These come first: a row with a
    missing parent never displaces a good one.
    """
    for constraint, table, key in PRIMARY_KEYS:
        if table != name:
            continue
        # One number per key, joined by that number: a key with very many rows meets in no task.
        chosen = judged.where(F.col(BROKEN).isNull() & F.col(key).isNotNull()).groupBy(key).agg(F.min(ROW).alias("_chosen"))
        judged = judged.join(chosen.select("_chosen"), judged[ROW] == F.col("_chosen"), "left")
        judged = judged.withColumn(BROKEN, F.coalesce(BROKEN, F.when(F.col("_chosen").isNull(), F.lit(constraint)))).drop("_chosen")
    return judged
