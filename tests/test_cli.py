"""The command-line entry lists every plan that takes a session and a data folder."""

from pluvio.__main__ import available_plans, main


def test_every_plan_is_listed(capsys):
    plans = available_plans()
    for name in ("district_monthly_summary", "hottest_cities", "district_weather_report",
                 "merge_observation_deliveries", "et_model_evaluation", "district_dry_spells"):
        assert name in plans
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "district_monthly_summary" in out
