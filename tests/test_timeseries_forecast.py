"""Series preparation, holdout rules, error metrics and the forecast model."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cropcast.operators import forecast as FC
from cropcast.operators import timeseries as TS

D0 = dt.date(2024, 1, 1)


def _series(spark, points, key="Onion"):
    return spark.createDataFrame(
        [(key, "Goa", D0 + dt.timedelta(days=d), float(y)) for d, y in points],
        "commodity string, state string, ds date, y double",
    )


def test_fill_calendar_gaps_interpolates(spark):
    out = TS.fill_calendar_gaps(_series(spark, [(0, 10), (3, 40), (4, 20)])).orderBy("ds").collect()
    assert [r["y"] for r in out] == [10, 20, 30, 40, 20]
    assert [r["observed"] for r in out] == [True, False, False, True, True]


@pytest.mark.parametrize("n,test_size,status", [(119, 30, "too_short"), (120, 30, "ok"), (154, 31, "ok"), (737, 90, "ok")])
def test_holdout_sizes(spark, n, test_size, status):
    s = _series(spark, [(2 * i, i) for i in range(n)])
    st = TS.forecast_series_status(s).first()
    assert (st["observations"], st["test_size"], st["train_size"], st["status"]) == (n, test_size, n - test_size, status)
    split = TS.holdout_split(s)
    if status == "ok":
        assert st["test_start"] == D0 + dt.timedelta(days=2 * (n - test_size))
        counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
        assert counts == {"test": test_size, "train": n - test_size}
        last_train = split.where("split = 'train'").agg(F.max("ds")).first()[0]
        first_test = split.where("split = 'test'").agg(F.min("ds")).first()[0]
        assert last_train < first_test
    else:
        assert st["test_start"] is None and split.count() == 0


def test_forecast_errors(spark):
    scored = spark.createDataFrame(
        [("Onion", "Goa", D0, 100.0, 110.0), ("Onion", "Goa", D0, 200.0, -5.0), ("Onion", "Goa", D0, 0.0, 10.0)],
        "commodity string, state string, ds date, y double, yhat double",
    )
    r = TS.forecast_errors(scored).first()
    assert r["mae"] == pytest.approx(73.333, abs=1e-3)
    assert r["rmse"] == pytest.approx(115.758, abs=1e-3)
    assert r["mape"] == pytest.approx(55.0)


def test_model_recovers_trend_and_weekly_season():
    days = np.arange(400, dtype=float)
    truth = (1000 + 2.0 * days) * (1 + 0.1 * np.sin(2 * np.pi * days / 7))
    model = FC.TrendSeasonModel().fit(days[:340], truth[:340])
    pred = model.predict(days[340:])
    mape = np.mean(np.abs(pred["yhat"].to_numpy() - truth[340:]) / truth[340:])
    assert mape < 0.03
    assert (pred["yhat_lower"] <= pred["yhat"]).all() and (pred["yhat"] <= pred["yhat_upper"]).all()
    again = FC.TrendSeasonModel().fit(days[:340], truth[:340]).predict(days[340:])
    assert np.allclose(again.to_numpy(), pred.to_numpy())


def test_backtest_and_future_on_a_synthetic_series(spark):
    rng = np.random.default_rng(7)
    pts = [(d, 1500 + 3 * d + 50 * math.sin(2 * math.pi * d / 7) + rng.normal(0, 5)) for d in range(0, 300) if d % 9 != 4]
    s = _series(spark, pts)
    m = FC.backtest(s, ["commodity", "state"]).first()
    assert m["test_days"] == TS.forecast_series_status(s).first()["test_size"]
    assert m["mape"] < 5.0
    fut = FC.forecast_future(s, ["commodity", "state"]).orderBy("forecast_date").collect()
    assert len(fut) == 90
    assert fut[0]["forecast_date"] == D0 + dt.timedelta(days=300)
    assert all(0 <= r["forecast_lower_80"] <= r["forecast_modal_price"] <= r["forecast_upper_80"] for r in fut)


def test_history_with_forecast_keeps_last_364_days(spark):
    s = _series(spark, [(d, 100 + d) for d in range(0, 500, 2)])
    fut = FC.forecast_future(s, ["commodity", "state"])
    out = TS.history_with_forecast(s, fut)
    hist = out.where("kind = 'history'").agg(F.min("ds"), F.max("ds"), F.count(F.lit(1))).first()
    assert hist[1] == D0 + dt.timedelta(days=498)
    assert (hist[1] - hist[0]).days <= 364
    assert out.where("kind = 'forecast'").count() == 90


def test_accuracy_report_lists_every_series(spark):
    metrics = spark.createDataFrame(
        [("Onion", "Goa", 1.0, 2.0, 3.0, 30, D0, D0), ("Rice", "Goa", 1.5, 2.5, 3.5, 31, D0, D0)],
        "commodity string, state string, mae double, rmse double, mape double, test_days int, test_start date, test_end date",
    )
    lines = [r["text"] for r in TS.accuracy_report_lines(metrics).orderBy("line_no").collect()]
    assert lines[0].startswith("#")
    assert sum(1 for t in lines if t.startswith("| Onion / Goa") or t.startswith("| Rice / Goa")) == 2
