"""Loads that remember what they loaded, and the fact's repair after a corrected listing."""

import datetime as dt
import os
from tickloom.operators.instruments import listed_as_active
from tickloom.plans import nightly
from tickloom.plans.landed import Landed

from sample_data import data_root


def test_repeated_night_loads_nothing(spark):
    w = Landed(spark, data_root("sf0.001"))
    load = nightly.NightlyLoad(w, w.workspace)
    required = listed_as_active(w.universe, w.listings)
    night = nightly.RUN_TIMES[-1]
    once = {r.dt: (r.outcome, r.rows) for r in load.run(w.pages, required, night).collect()}
    loaded = {d for d, (outcome, _) in once.items() if outcome == "loaded"}
    assert loaded and {r.dt for r in load.record().collect()} == loaded
    table = spark.read.parquet(load.raw_path)
    assert {r.dt: r["count"] for r in table.groupBy("dt").count().collect()} == {d: once[d][1] for d in loaded}
    files = sorted(table.inputFiles())
    again = {r.dt: (r.outcome, r.rows) for r in load.run(w.pages, required, night).collect()}
    assert again == {d: ("held", 0) if d in loaded else once[d] for d in once}
    assert sorted(spark.read.parquet(load.raw_path).inputFiles()) == files and load.record().count() == len(loaded)


def test_night_without_pages_succeeds(spark):
    w = Landed(spark, data_root("sf0.001"))
    load = nightly.NightlyLoad(w, w.workspace)
    early = dt.datetime(2020, 1, 1, 1, 30)
    assert load.run(w.pages, listed_as_active(w.universe, w.listings), early).count() == 0
    assert load.record().count() == 0


def _files(path):
    return {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("date_key=")}
