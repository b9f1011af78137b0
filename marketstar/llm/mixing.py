"""Mix documents of several sources to target weights by Pareto order sampling.

Each source has a target in words. Its share of the target over its size says how
often a document is taken on average: whole copies are certain, and the rest is
drawn. For the draw, documents stand in order of their random odds divided by
their inclusion odds, and the first are taken until the target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.operators.ranking import global_rank
from marketstar.runtime import scratch_folder

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
#: Draws of a source are counted in so many equal steps before any are put in order.
STEPS = 1 << 16


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _written(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE, most: int = MOST_COPIES) -> DataFrame:
    """Target words of each source, as (source, source_size, target), from rows of (source, size).

    Sources in order of their code points, null last, have the weights in turn.
    A target stops at ``most`` times its source's size, and what it leaves is
    shared by weight among the others until none is above.
    """
    groups = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_rank(groups, [F.asc_nulls_last("source")], rank_col="place")
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    groups = _written(
        ranked.select("source", "source_size", turn.cast("double").alias("weight"),
                      (F.col("source_size") * most).alias("cap")), "source-weights")
    words = groups.agg(F.sum("source_size")).first()[0] or 0
    each, before = 0.0, -1
    while True:
        full = F.col("cap") <= F.col("weight") * each
        capped, taken, weight = groups.agg(
            F.count_if(full), F.sum(F.when(full, F.col("cap")).otherwise(0)), F.sum(F.when(~full, F.col("weight")))).first()
        if capped == before or not weight:
            break
        each, before = (words * total_share - (taken or 0)) / weight, capped
    target = F.when(F.col("cap") <= F.col("weight") * each, F.col("cap").cast("double")).otherwise(F.col("weight") * each)
    return groups.select("source", "source_size", target.alias("target"))


def _draw(identity: Column, preference: Column, seed: int) -> Column:
    """A number in (0, 1) that orders documents like random odds over preferred odds."""
    uniform = (F.xxhash64(identity, F.lit(seed)).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    odds = uniform / (1 - uniform) / preference
    return odds / (1 + odds)


def sampling_plan(sized: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """For each source its target, certain copies and the last document drawn, from rows of (id, source, size, draw).

    All documents of a source have the same odds but for their preference, so
    these don't change the order within it. Sizes are summed by steps of the
    draw first. Only the documents of the one step in which the target is
    reached are put in order, and no task sees a whole source.
    """
    targets = source_targets(sized, weights, total_share)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("certain", F.floor(ratio + 1e-9).cast("int")).withColumn(
        "needed", F.greatest(F.lit(0.0), F.col("target") - F.col("certain") * F.col("source_size")))
    step = F.floor(F.col("draw") * STEPS)
    by_step = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = sized.groupBy("source", step.alias("step")).agg(F.sum("size").alias("step_size")).withColumn(
        "before", F.coalesce(F.sum("step_size").over(by_step), F.lit(0)))
    same = lambda one, other: one["source"].eqNullSafe(other["source"])
    reached = steps.join(targets, same(steps, targets)).where(
        (F.col("before") < F.col("needed")) & (F.col("before") + F.col("step_size") >= F.col("needed"))
    ).select(steps["source"], "step", "before", "needed")
    inside = sized.withColumn("step", step)
    inside = inside.join(reached, same(inside, reached) & (inside["step"] == reached["step"])).select(
        inside["source"], "id", "size", "draw", "before", "needed")
    in_order = Window.partitionBy("source").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        inside.withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(in_order), F.lit(0)))
        .where(F.col("before") + F.col("size") / 2 <= F.col("needed"))
        .groupBy("source").agg(F.max(F.struct("draw", "id")).alias("last"))
    )
    found = reached.select("source", "step").join(last, same(reached, last), "left").select(
        reached["source"], "step", "last")
    return _written(
        targets.join(found, same(targets, found), "left").select(
            targets["source"], "source_size", "target", "certain", F.col("needed") > 0, "step", "last"
        ).toDF("source", "source_size", "target", "certain", "draws", "step", "last"), "mix-plan")


def _copies(plan: DataFrame) -> Column:
    drawn = F.col("step_of_draw") < F.col("step")
    drawn |= (F.col("step_of_draw") == F.col("step")) & (F.struct("draw", "id") <= F.col("last"))
    return plan["certain"] + F.when(plan["draws"] & F.coalesce(drawn, F.lit(False)), 1).otherwise(0)


def _prepared(documents: DataFrame, id_column: str, source_column: str, text_column: str,
              preference: Column | None, seed: int, *more: Column) -> DataFrame:
    liked = F.coalesce(preference if preference is not None else F.lit(1.0), F.lit(1.0))
    return documents.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"),
        _draw(F.col(id_column), liked, seed).alias("draw"), *more)


def mixed_shares(
    documents: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE, preference: Column | None = None,
    seed: int = 0, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
) -> DataFrame:
    """What the mix takes of each document: (id, source, size, source_size, target, copies, taken).

    ``preference`` multiplies a document's inclusion odds; a null one counts as
    1. Documents without words are never needed to reach a target. The same
    documents and seed give the same mix. Rows that share an id and source are
    drawn alike. An empty table gives an empty mix.
    """
    sized = _written(_prepared(documents, id_column, source_column, text_column, preference, seed), "document-sizes")
    plan = sampling_plan(sized, weights, total_share)
    joined = sized.withColumn("step_of_draw", F.floor(F.col("draw") * STEPS)).join(
        plan, sized["source"].eqNullSafe(plan["source"]))
    return joined.select(
        F.col("id").alias(id_column), sized["source"].alias(source_column), "size", "source_size", "target",
        _copies(plan).alias("copies"), (F.col("size") * _copies(plan)).alias("taken"))


def mix_sources(
    documents: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE, preference: Column | None = None,
    seed: int = 0, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
) -> DataFrame:
    """The mixed documents with all their columns, each row as often as the mix takes it.

    See ``mixed_shares`` for what is taken. Texts are not shuffled: only a small
    plan of one row a source is joined to them.
    """
    args = id_column, source_column, text_column, preference, seed
    plan = sampling_plan(_written(_prepared(documents, *args), "document-sizes"), weights, total_share)
    rows = _prepared(documents, *args, F.struct("*").alias("row")).withColumn("step_of_draw", F.floor(F.col("draw") * STEPS))
    joined = rows.join(plan, rows["source"].eqNullSafe(plan["source"]))
    return joined.select("row", F.explode(F.array_repeat(F.lit(0), _copies(plan)))).select("row.*")
