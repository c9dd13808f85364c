"""Plan checks: filters reach the Parquet scan, only needed columns are read, no Python UDFs run."""

import os

from tarmac.plans import gold, registry, silver
from tarmac.sources.csv_drops import parse_landed_lines, read_csv_drops


def plan_text(df):
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_silver_scan_is_pruned_and_filtered(spark, data_root):
    df = gold.silver_from_records(spark, os.path.join(data_root, "sf0.01")).groupBy("route", "dep_hour").count()
    plan = plan_text(df)
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for f in ("IsNotNull(FlightDate)", "EqualTo(Cancelled,0.0)", "IsNotNull(DepDelayMinutes)", "IsNotNull(ArrDelayMinutes)"):
        assert f in pushed
    read_schema = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert "Tail_Number" not in read_schema and "CarrierDelay" not in read_schema
    assert read_schema.count(":") == 8


def test_no_python_evaluation_in_relational_jobs(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    frames = [
        gold.silver_from_records(spark, d),
        silver.replayed_silver(silver.read_flight_records(spark, d)),
        registry.run_metric_tables(registry.read_predictions(spark, d), registry.read_runs(spark, d))["roc_auc"],
        parse_landed_lines(read_csv_drops(spark, d)),
    ]
    for df in frames:
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_on_parsed_lines_do_not_repeat_the_split(spark, data_root):
    from tarmac.sources.csv_drops import accepted_rows, rejected_lines

    parsed = parse_landed_lines(read_csv_drops(spark, os.path.join(data_root, "sf0.001")))
    for df in (rejected_lines(parsed), accepted_rows(parsed)):
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple")
        plan = df._jdf.queryExecution().explainString(mode).split("== Physical Plan ==")[-1]
        assert plan.count("split(") <= 2
