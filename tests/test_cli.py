"""The command line lists the runnable names and writes a report."""

from marketstar.__main__ import available, main


def test_lists_every_report(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "monthly_revenue" in listed and "streaming_payment_totals" in listed
    assert set(listed) == set(available())


def test_writes_a_report(spark, data_dir, scratch):
    out = str(scratch / "aov")
    main(["monthly_aov", "--tables", str(data_dir / "sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["month", "avg_order_value"] and written.count() > 0
