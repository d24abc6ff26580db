"""Feed flattening and audit, and the streaming jobs against their batch equivalents."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from cropcast.operators.cleaning import apply_row_rules
from cropcast.plans.tables import read_table
from cropcast.sources.landing import stage_lines
from cropcast.streaming import alerts, feed_ingest

PAGE_SCHEMA = (
    "page_id bigint, run_id bigint, request_commodity string, request_date string, page_offset int, "
    "page_limit int, attempt int, fetched_at timestamp, http_status int, total int, "
    "records array<struct<state:string,district:string,market:string,commodity:string,variety:string,"
    "grade:string,arrival_date:string,min_price:string,max_price:string,modal_price:string>>"
)


def _rec(i):
    return ("Goa", "North", f"M{i}", "Onion", "Red", "FAQ", "01/03/2025", "10", "20", "15")


@pytest.fixture(scope="module")
def work():
    return tempfile.mkdtemp(prefix="run-feed-", dir="/tmp")


def test_late_pages_replays_and_pages_that_give_up(spark):
    """Made-up pages: day 2 gives up at first, a later file holds older timestamps, and a batch is replayed."""
    import datetime as dt

    folder = tempfile.mkdtemp(prefix="run-late-", dir="/tmp")
    pages, out, ckpt = (os.path.join(folder, name) for name in ("pages", "out", "ckpt"))

    def page(number, day, hour, records):
        fetched = dt.datetime(2025, 3, 9, hour)
        status = 200 if records else 503
        return (number, number // 10, "Onion", f"0{day}/03/2025", 0, 9, number % 10, fetched, status, None, records)

    def add(rows):
        spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(pages)
        return feed_ingest.ingest_feed(spark, pages, out, ckpt)

    padded = ("Goa", "North", "  M1 ", "Onion", "Red", "FAQ", "01/03/2025", "10", "20", "15")
    failed = [page(20 + attempt, 2, 8, None) for attempt in range(1, 5)]
    lander = add([page(11, 1, 8, [padded]), *failed, page(31, 3, 8, [_rec(3)])])
    assert {row.market for row in lander.landed().collect()} == {"  M1 ", "M3"}
    assert (lander.state()["last_ingested_date"], lander.state()["page_gave_up"]) == ("2025-03-01", True)
    lander = add([page(41, 2, 1, [_rec(2)])])
    assert {row.market for row in lander.landed().collect()} == {"  M1 ", "M2", "M3"}
    assert lander.state()["last_ingested_date"] == "2025-03-03"
    last = lander.state()["batch_id"]
    lander.land_batch(spark.read.parquet(pages).where("page_id = 41"), last)
    lander.land_batch(spark.read.parquet(pages).limit(0), last + 1)
    assert lander.landed().count() == 3
    assert lander.state()["batch_id"] == last


def made_up_page(run, offset, attempt, records, day="01/03/2025"):
    """One attempt at a page of two records; without records it failed."""
    import datetime as dt

    status = 200 if records is not None else 503
    number = run * 100 + offset * 10 + attempt
    return (number, run, "Onion", day, offset, 2, attempt, dt.datetime(2025, 3, 9), status, None, records)


def test_landed_text_is_unchanged(spark):
    """Made-up values with line breaks, quotation marks, backslashes, commas, spaces, and empty or missing text."""
    odd = ["a\nb\\", 'say "x",\\', "\r\n", "\r", " padded\t", "", None, '"', "\\\"", "#1", "é\u2028"]
    records = [("Goa", value, f"M{at}", "Onion", value, "FAQ", "01/03/2025", "10", "20", value) for at, value in enumerate(odd)]
    lander = feed_ingest.FeedLander(spark, tempfile.mkdtemp(prefix="run-text-", dir="/tmp"))
    page = (*made_up_page(1, 0, 1, records)[:5], 100, *made_up_page(1, 0, 1, records)[6:])
    lander.land_batch(spark.createDataFrame([page], PAGE_SCHEMA), 0)
    landed = [tuple(row)[2:] for row in lander.landed().collect()]
    assert len(landed) == len(records) and set(landed) == set(records)


def test_an_alert_is_raised_once(spark):
    """Made-up pages: a price far above the series comes again later, then on a page that was fetched earlier."""
    import datetime as dt

    rows = [("Onion", "Goa", "North", "M1", dt.date(2025, 2, 20 + day), 10.0 + day % 2) for day in range(8)]
    known = spark.createDataFrame(rows, "commodity string, state string, district string, market string, arrival_date date, modal_price double")
    watch = alerts.PriceWatch(spark, known, tempfile.mkdtemp(prefix="run-alerts-", dir="/tmp"))
    raised = []
    for batch_id, hour in enumerate((9, 12, 6)):
        page = list(made_up_page(batch_id, 0, 1, [_rec(1), ("Goa", "North", "M1", "Onion", "Red", "FAQ", "01/03/2025", "9", "20", "10.5")]))
        page[7] = dt.datetime(2025, 3, 9, hour)
        pages = spark.createDataFrame([tuple(page)], PAGE_SCHEMA)
        for _ in range(2):
            watch.watch_batch(pages, batch_id)
        raised.append(watch.sightings(watch.alerts().schema).where(F.col("batch_id") == batch_id).count())
        found = watch.alerts().collect()
        assert [(row.modal_price, row.recent_price, row.first_seen_at.hour) for row in found] == [(15.0, 10.5, 6 if hour == 6 else 9)]
    assert raised == [1, 0, 1]


def test_a_batch_of_pages_is_cleaned_once(spark, monkeypatch):
    """Made-up page; what is judged comes from written files, not from the page again."""
    known = spark.createDataFrame([], "commodity string, state string, district string, market string, arrival_date date, modal_price double")
    watch = alerts.PriceWatch(spark, known, tempfile.mkdtemp(prefix="run-alerts-", dir="/tmp"))
    judged, judge = [], watch.judge
    monkeypatch.setattr(watch, "judge", lambda quotes: judged.append(quotes) or judge(quotes))
    watch.watch_batch(spark.createDataFrame([made_up_page(1, 0, 1, [_rec(1)])], PAGE_SCHEMA), 0)
    assert [quotes.count() for quotes in judged] == [1] and judged[0].inputFiles()


def test_boundary_rings_match_a_direct_parse(spark, sf_small):
    import json

    rows = read_table(spark, sf_small, "boundary_features").collect()
    expected = {}
    for r in rows:
        geom = r["geometry"]
        if geom is None or not geom["coordinates"]:
            continue
        coords = json.loads(geom["coordinates"])
        if geom["type"] == "Polygon":
            rings = [coords[0]] if coords else []
        elif geom["type"] == "MultiPolygon":
            rings = [p[0] for p in coords if p]
        else:
            rings = []
        for i, ring in enumerate(rings):
            if ring:
                expected[(r["feature_no"], i)] = [[float(x) for x in pt] for pt in ring]
    got = {(r["feature_no"], r["ring_no"]): [list(p) for p in r["ring"]] for r in feeds_rings(spark, sf_small)}
    assert got == expected


def feeds_rings(spark, data_dir):
    from cropcast.plans.maps import boundary_rings

    return boundary_rings(spark, data_dir).collect()
