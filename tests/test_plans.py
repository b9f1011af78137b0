"""Physical plans: reports stay in the JVM, and customer rankings never use one task."""

import pytest

from marketstar.operators.cleaning import build_star
from marketstar.operators.customers import clv_distribution, top_customers_by_clv
from marketstar.operators.rfm import rfm_base
from marketstar.plans import jobs, runs
from marketstar.sources.raw import read_raw_tables

BATCH_REPORTS = [
    "run_monthly_revenue", "run_monthly_kpis", "run_revenue_by_state", "run_category_revenue",
    "run_category_share", "run_monthly_freight", "run_delivery_summary", "run_delivery_by_state",
    "run_new_vs_repeat_monthly", "run_cohort_retention", "run_rfm_base", "run_check_constraints",
    "run_constraint_violation_rows", "run_raw_dedup_summary", "run_timestamp_parse_failures",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def physical_plan(spark, df, name):
    df.createOrReplaceTempView(name)
    return spark.sql(f"EXPLAIN EXTENDED SELECT * FROM {name}").first()[0].split("== Physical Plan ==")[1]


@pytest.mark.parametrize("report", BATCH_REPORTS)
def test_reports_run_without_python(spark, data_dir, report):
    plan = physical_plan(spark, getattr(runs, report)(spark, str(data_dir / "sf0.001")), report)
    assert not [node for node in PYTHON_NODES if node in plan]


@pytest.mark.parametrize("report", ["run_rfm_scores", "run_customer_pareto"])
def test_customer_rankings_gather_only_per_partition_counts(spark, data_dir, report):
    plan = physical_plan(spark, getattr(runs, report)(spark, str(data_dir / "sf0.001")), report)
    lines = [line.strip(" :+-") for line in plan.splitlines()]
    gathered = [lines[i + 1] for i, line in enumerate(lines) if line.startswith("Exchange SinglePartition")]
    assert gathered, "expected the per-partition offsets to be gathered"
    assert all("keys=[_part" in below for below in gathered), gathered


def test_monthly_revenue_reads_three_order_columns(spark, data_dir):
    plan = physical_plan(spark, runs.run_monthly_revenue(spark, str(data_dir / "sf0.001")), "pruned_revenue")
    scan = next(line for line in plan.splitlines() if "raw_orders.parquet" in line)
    assert scan.split("ReadSchema: struct<")[1].count(":") == 3


def test_report_batch_sums_customer_spend_once(spark, data_dir):
    star = jobs.materialize(build_star(read_raw_tables(spark, str(data_dir / "sf0.001"))))
    reports, orders = jobs.analysis_reports(star), star.fact_orders
    alone = {"top_customers_by_clv": top_customers_by_clv(orders), "clv_distribution": clv_distribution(orders), "rfm_base": rfm_base(orders)}
    for name, report in alone.items():
        assert "hashpartitioning(customer_id" not in physical_plan(spark, reports[name], name), name
        assert sorted(map(str, reports[name].collect())) == sorted(map(str, report.collect())), name
