"""Whole jobs: clean, export, lay out, load, publish views, run report batches.

Each job composes the operators into one unit a scheduler can run. Jobs that
write return a small DataFrame describing what they wrote; row counts of
written tables are observed during the write itself, never by a second pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketstar.operators import categories, customers, operations, revenue, rfm
from marketstar.operators.cleaning import Star, build_star
from marketstar.operators.pareto import customer_pareto
from marketstar.operators.quality import PRIMARY_KEYS
from marketstar.operators.quarantine import BROKEN, ROW, judge_keys, judge_references
from marketstar.runtime import checkpoint_root, scratch_folder
from marketstar.sources.raw import RawTables
from marketstar.sources.star_io import (
    read_star_parquet,
    write_table_csv,
)
from marketstar.sources.warehouse import layout_month_counts, refresh_star, write_star_layout


def materialize(star: Star) -> Star:
    """Compute each star table once and cut its lineage with a reliable checkpoint.

    Jobs that run many reports over one star use this, so the cleaning plan
    runs once per table rather than once per report, and a lost executor
    re-reads checkpoint files instead of recomputing the cleaning.
    """
    checkpoint_root(star.fact_orders.sparkSession)
    return Star(**{name: df.checkpoint(eager=True) for name, df in star.tables().items()})


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(star: Star) -> DataFrame:
    """Row count of each of the four star tables."""
    return _union([df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
                   for name, df in star.tables().items()])


def load_audit(star: Star) -> DataFrame:
    """Row and column count of each star table."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns"))
        for name, df in star.tables().items()])


def write_observed(spark: SparkSession, star: Star, write: Callable[[str, DataFrame], None]) -> DataFrame:
    """Write every star table with ``write(name, df)``, counting rows as they are written."""
    results = []
    for name, df in star.tables().items():
        seen = Observation(f"written_{name}")
        write(name, df.observe(seen, F.count(F.lit(1)).alias("rows")))
        results.append((name, int(seen.get["rows"]), len(df.columns)))
    return spark.createDataFrame(results, "table_name string, rows bigint, columns int")


def load_and_audit(spark: SparkSession, star: Star, out_folder: str) -> DataFrame:
    """Write the star as Parquet under ``out_folder``; rows and columns per table as written."""
    base = out_folder.rstrip("/")
    return write_observed(spark, star, lambda name, df: df.write.mode("overwrite").parquet(f"{base}/{name}"))


def clean_raw_to_star(spark: SparkSession, raw: RawTables, out_folder: str) -> DataFrame:
    """The cleaning job: build the star from the raw exports and write it as Parquet.

    Each table replaces ``<out_folder>/<table>``; a rerun on the same input
    writes the same rows. Returns the rows written per table.
    """
    star = build_star(raw)
    base = out_folder.rstrip("/")

    def write(name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{base}/{name}")

    return write_observed(spark, star, write).select("table_name", "rows")


def export_star_csv(spark: SparkSession, star: Star, out_folder: str) -> DataFrame:
    """Write the star as headered CSV folders (see ``write_star_csv``); rows per table."""
    base = out_folder.rstrip("/")
    written = write_observed(spark, star, lambda name, df: write_table_csv(df, f"{base}/{name}"))
    return written.select("table_name", "rows")


def write_layout(spark: SparkSession, star: Star, out_folder: str) -> DataFrame:
    """Write the access layout (see ``write_star_layout``); orders stored per month."""
    write_star_layout(star, out_folder)
    return layout_month_counts(spark, out_folder)


def refresh_star_tables(spark: SparkSession, star_folder: str, database: str,
                        location: str | None = None) -> DataFrame:
    """Full refresh of the warehouse tables from a cleaned star folder.

    All four table folders are resolved before anything changes (a missing
    one raises there); then the keys are validated and the load is either
    refused as a whole or done parents first.
    """
    star = read_star_parquet(spark, star_folder)
    return refresh_star(spark, star, database, location)


def load_star_with_quarantine(spark: SparkSession, star: Star, out_folder: str) -> DataFrame:
    """Load the rows that keep every key constraint and set the others aside.

    Good rows replace ``<out_folder>/loaded/<table>``, parents before children.
    The others replace ``<out_folder>/quarantined/<table>``, in full and with
    the constraint that they break. Returns both row counts per table. A rerun
    after a stop starts over and gives the same counts and a valid star.
    """
    base, work = out_folder.rstrip("/"), scratch_folder(spark, "quarantine")
    keyed = {table for _, table, _ in PRIMARY_KEYS}
    accepted, results = {}, []
    for name, rows in star.tables().items():
        rows = judge_references(rows, name, accepted)
        if name in keyed:  # a stored number makes the choice among rows of one key the same for all readers
            rows.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(f"{work}/rows/{name}")
            rows = judge_keys(spark.read.parquet(f"{work}/rows/{name}"), name)
        rows = rows.drop(ROW)
        rows.write.partitionBy(BROKEN).parquet(f"{work}/judged/{name}")  # good and refused rows lie apart, so each is read once
        judged, counts = spark.read.schema(rows.schema).parquet(f"{work}/judged/{name}"), []
        good = F.col(BROKEN).isNull()
        for kind, part in (("loaded", judged.where(good).drop(BROKEN)), ("quarantined", judged.where(~good))):
            seen = Observation(f"{kind}_{name}")
            part.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{base}/{kind}/{name}")
            counts.append(int(seen.get["rows"]))
        accepted[name] = spark.read.parquet(f"{base}/loaded/{name}")
        results.append((name, *counts))
    return spark.createDataFrame(results, "table_name string, rows_loaded bigint, rows_quarantined bigint")


REPORT_VIEWS = ("rfm_segments_summary", "vw_monthly_kpis", "vw_customer_pareto")


def register_report_views(spark: SparkSession, fact_orders: DataFrame) -> DataFrame:
    """Publish the three reporting views for SQL users; rows each view returns."""
    segments = rfm.rfm_segments(rfm.rfm_scores_exact(fact_orders))
    rfm.rfm_segment_summary(segments).createOrReplaceTempView("rfm_segments_summary")
    revenue.monthly_kpis(fact_orders).createOrReplaceTempView("vw_monthly_kpis")
    customer_pareto(fact_orders).createOrReplaceTempView("vw_customer_pareto")
    return _union([spark.sql(f"SELECT '{v}' AS view_name, count(*) AS rows FROM {v}") for v in REPORT_VIEWS])


def analysis_reports(star: Star) -> dict[str, DataFrame]:
    """The batch of analytical reports, each with default parameters.

    Four of them rest on what each customer spent, which is summed and stored once.
    """
    fo, fi, dc, dp = star.fact_orders, star.fact_order_items, star.dim_customers, star.dim_products
    checkpoint_root(fo.sparkSession)
    spend = customers.customer_spend(fo).checkpoint()
    return {
        "table_row_counts": table_row_counts(star),
        "monthly_revenue": revenue.monthly_revenue(fo),
        "monthly_aov": revenue.monthly_aov(fo),
        "revenue_by_state": revenue.revenue_by_state(fo, dc),
        "repeat_purchase_rate": customers.repeat_purchase_rate(fo),
        "top_customers_by_clv": customers.top_customers_by_clv(fo, spend=spend),
        "clv_distribution": customers.clv_distribution(fo, spend=spend),
        "category_revenue": categories.category_revenue(fi, dp),
        "top_categories": categories.top_categories(fi, dp),
        "category_share": categories.category_share(fi, dp),
        "delivery_summary": operations.delivery_summary(fo),
        "delivery_by_state": operations.delivery_by_state(fo, dc),
        "order_status_breakdown": operations.order_status_breakdown(fo),
        "new_vs_repeat_monthly": customers.new_vs_repeat_monthly(fo),
        "monthly_freight": categories.monthly_freight(fo, fi),
        "rfm_base": rfm.rfm_base(fo, spend=spend),
        "rfm_segment_summary": rfm.rfm_segment_summary(rfm.rfm_segments(rfm.rfm_scores_exact(fo, spend=spend))),
    }


def run_analysis_reports(spark: SparkSession, star: Star, out_folder: str) -> DataFrame:
    """Write every analytical report to ``<out_folder>/<report>``, with the rows of each as written."""
    written = []
    for name, report in analysis_reports(star).items():
        seen = Observation(f"report_{name}")
        report.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{out_folder.rstrip('/')}/{name}")
        written.append((name, int(seen.get["rows"])))
    return spark.createDataFrame(written, "report_name string, rows bigint")
