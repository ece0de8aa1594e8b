"""The profile that grows by loading day, and drift between months."""
import datetime as dt

import numpy as np
import pytest

from aeroprism.operators.drift import period_drift
from aeroprism.operators.loading_profile import extend_profile
from aeroprism.plans import monitoring
from aeroprism.plans.common import flights
from tests.oracle import assert_same

EXACT = ["loading_day", "column_name", "row_count", "null_count", "min", "max"]


def check_against_rows(profile, table):
    """Every row of the profile against all rows loaded up to its day."""
    table = table.sort_values("loaded_at")
    days = table["loaded_at"].dt.date.to_numpy()
    assert set(profile["loading_day"]) == set(days) and len(profile) == len(set(days)) * len(table.columns)
    for r in profile.itertuples():
        column = table[r.column_name].iloc[:np.searchsorted(days, r.loading_day, side="right")]
        known = column.dropna()
        assert (r.row_count, r.null_count) == (len(column), len(column) - len(known))
        assert abs(r.approx_distinct - known.nunique()) <= 0.1 * known.nunique()
        if known.empty or not np.issubdtype(known.dtype, np.number):
            assert np.isnan([r.min, r.q25, r.median, r.q75, r.max]).all()
            continue
        assert (r.min, r.max) == (known.min(), known.max())
        for p, v in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            assert (known < v).sum() <= (p + 0.01) * len(known) and (known <= v).sum() >= (p - 0.01) * len(known)


def test_profile_grows_by_new_days_only(spark, small_dir, tmp_path):
    rows = flights(spark, small_dir).select("record_id", "ORIGIN_AIRPORT", "TAIL_NUMBER", "WEATHER_DELAY", "loaded_at")
    at_once = extend_profile(spark, rows, "loaded_at", f"{tmp_path}/once").toPandas()
    check_against_rows(at_once, rows.toPandas())

    first = extend_profile(spark, rows, "loaded_at", f"{tmp_path}/steps", dt.date(2020, 6, 30)).toPandas()
    assert first["loading_day"].max() <= dt.date(2020, 6, 30)
    # Were earlier days read again, these rows would count.
    changed = rows.union(rows.where("loaded_at < '2020-06-01'"))
    extend_profile(spark, changed, "loaded_at", f"{tmp_path}/steps", dt.date(2020, 7, 1))
    steps = extend_profile(spark, changed, "loaded_at", f"{tmp_path}/steps").toPandas()
    check_against_rows(steps, rows.toPandas())
    key = ["loading_day", "column_name"]
    assert steps[EXACT].sort_values(key, ignore_index=True).equals(at_once[EXACT].sort_values(key, ignore_index=True))
    kept = steps.merge(first[key]).sort_values(key, ignore_index=True)
    assert kept.equals(first.sort_values(key, ignore_index=True))
    again = extend_profile(spark, changed, "loaded_at", f"{tmp_path}/steps")
    assert again.count() == len(steps)


def test_profile_of_empty_and_all_null_input(spark, tmp_path):
    rows = spark.createDataFrame([(None, None, None), (None, float("nan"), dt.datetime(2020, 1, 5, 23, 59))],
                                 "i int, d double, t timestamp_ntz")
    with pytest.raises(ValueError, match="no row"):
        extend_profile(spark, rows.limit(1).where("t is not null"), "t", f"{tmp_path}/none")
    found = {r["column_name"]: r for r in extend_profile(spark, rows, "t", f"{tmp_path}/one").collect()}
    assert (found["i"]["row_count"], found["i"]["null_count"], found["i"]["approx_distinct"]) == (1, 1, 0)
    assert found["i"]["median"] is None and found["d"]["median"] is None and found["d"]["approx_distinct"] == 1


def test_drift_matches_sql(spark, small_dir):
    assert_same(monitoring.monthly_drift(spark, small_dir), small_dir, monitoring.MONTHLY_DRIFT_SQL)


def test_drift_of_small_groups(spark):
    rows = [(1, "a", 1.0, None), (1, "a", 2.0, None), (2, "a", 2.0, 5), (2, "b", 3.0, None), (4, None, -1.0, 5),
            (None, "z", 0.0, 0)]
    df = spark.createDataFrame(rows, "m int, s string, x double, gaps int")
    found = {(r["m"], r["column_name"]): tuple(r)[2:] for r in period_drift(df, "m", ["s", "x", "gaps"]).collect()}
    assert found == {(2, "s"): (0.0, 0.0, 0.5), (2, "x"): (0.0, 0.0, 0.5), (2, "gaps"): (0.5, 1.0, None),
                     (4, "s"): (1.0, 0.0, None), (4, "x"): (0.0, 0.0, 1.0), (4, "gaps"): (0.0, 0.75, 0.0)}
    assert period_drift(df.where("m = 1"), "m", ["s"]).count() == 0


def test_drift_drops_redeliveries_once(spark, small_dir, monkeypatch):
    seen = []
    monkeypatch.setattr(monitoring, "period_drift", lambda df, *_: seen.append(df) or df)
    plan = monitoring.monthly_drift(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(record_id" not in plan
    assert seen[0].count() == seen[0].select("record_id").distinct().count()
