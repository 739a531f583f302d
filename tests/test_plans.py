"""Plan shape: station joins are broadcast after a size check, filters and column
pruning reach the scan, and no Python function runs in the analyses."""

from pluvio.plans import dashboard, lines, monthly, rankings


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_station_join_is_broadcast_and_scan_is_pruned(spark, small_dir):
    df = monthly.district_monthly_summary(spark, small_dir)
    text = df._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in text
    assert "ReadSchema: struct<location_id:bigint,date_str:string,temperature_2m_mean:double,precipitation_hours:double>" in plan_text(df) \
        or "struct<location_id:bigint,date_str:string,temperature_2m_mean:double,precipitation_hours:double>" in text


def test_extreme_filter_is_pushed_to_the_scan(spark, small_dir):
    from pluvio.operators import rankings as ranking_ops
    from pluvio.sources import tables
    counts = ranking_ops.extreme_days_by_city(tables.observations(spark, small_dir),
                                              tables.locations(spark, small_dir))
    text = counts._jdf.queryExecution().toString()
    assert "PushedFilters" in text and "GreaterThan(precipitation_sum,10.0)" in text


def test_no_python_functions_in_plans(spark, small_dir):
    for df in (monthly.district_monthly_summary(spark, small_dir),
               rankings.hottest_cities(spark, small_dir),
               dashboard.dashboard_summary_from_observations(spark, small_dir),
               lines.read_observation_file(spark, small_dir),
               lines.parse_monthly_report(spark, small_dir)):
        text = df._jdf.queryExecution().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
