import random
from datetime import datetime, timezone

import pytest

from convoy.plans import assignments
from convoy.session import materialize

FEED = "vin string, driver_id string, start_timestamp string, end_timestamp string, daily_rate string, " \
       "region string, source_file string"


def _epoch(*args):
    return str(int(datetime(*args, tzinfo=timezone.utc).timestamp()))


def _registry(spark, vins):
    return spark.createDataFrame([(v,) for v in vins], "vin string")


def _run(spark, rows, vins=("AB12CD34",)):
    feed = spark.createDataFrame(rows, FEED)
    return assignments.clean_assignments(feed, _registry(spark, vins))


def test_rate_bounds(spark):
    rows = [("AB12CD34", "DRV_000" + str(i), _epoch(2024, 1, 1 + i), "", r, "North", "a1.csv")
            for i, r in enumerate(["299.99", "300", "100000", "100000.01"])]
    checked = assignments.checked_bookings(spark.createDataFrame(rows, FEED), _registry(spark, ["AB12CD34"]))
    reasons = [r.reason for r in checked.orderBy("driver_id").collect()]
    assert reasons == ["Rate Out of Range", None, None, "Rate Out of Range"]


def test_lower_rate_overlap_loses_in_file(spark):
    rows = [("AB12CD34", "DRV_0001", _epoch(2024, 1, 1), _epoch(2024, 1, 10), "500", "North", "a1.csv"),
            ("AB12CD34", "DRV_0002", _epoch(2024, 1, 5), _epoch(2024, 1, 15), "600", "North", "a1.csv")]
    hist, rej = _run(spark, rows)
    assert [r.driver_id for r in hist.collect()] == ["DRV_0002"]
    assert [r.corruption_reason for r in rej.collect()] == ["Duplicate VIN Interval – Lower Rate Driver Rejected"]


def test_equal_rates_both_stay_and_align(spark):
    rows = [("AB12CD34", "DRV_0001", _epoch(2024, 1, 1), _epoch(2024, 1, 10), "500", "North", "a1.csv"),
            ("AB12CD34", "DRV_0002", _epoch(2024, 1, 5), _epoch(2024, 1, 15), "500", "North", "a1.csv")]
    hist, _ = _run(spark, rows)
    got = {r.driver_id: (r.end_date, r.status) for r in hist.collect()}
    assert got["DRV_0001"] == (datetime(2024, 1, 5), "ARCHIVED")
    assert got["DRV_0002"] == (datetime(2024, 1, 15), "ARCHIVED")


def test_history_chain_across_files(spark):
    rows = [("AB12CD34", "DRV_0001", _epoch(2012, 1, 1), "", "500", "North", "a1.csv"),
            ("AB12CD34", "DRV_0002", _epoch(2013, 1, 1), "", "500", "North", "a2.csv"),
            ("AB12CD34", "DRV_0003", _epoch(2014, 1, 1), "", "500", "North", "a2.csv")]
    hist, _ = _run(spark, rows)
    got = {r.driver_id: (r.end_date, r.status) for r in hist.collect()}
    assert got == {"DRV_0001": (datetime(2013, 1, 1), "ARCHIVED"), "DRV_0002": (datetime(2014, 1, 1), "ARCHIVED"),
                   "DRV_0003": (None, "IN-TRANSIT")}


def test_repeated_row_survives_once(spark):
    row = ("AB12CD34", "DRV_0001", _epoch(2024, 1, 1), "", "500", "North", "a1.csv")
    hist, rej = _run(spark, [row, row])
    assert hist.count() == 1 and rej.count() == 0


def test_misaligned_row_is_rejected(spark):
    rows = [("AB12CD34", "DRV_0001", _epoch(2024, 1, 10), _epoch(2024, 1, 5), "500", "North", "a1.csv"),
            ("AB12CD34", "DRV_0002", _epoch(2024, 2, 1), "", "500", "North", "a2.csv")]
    hist, rej = _run(spark, rows)
    assert [r.driver_id for r in hist.collect()] == ["DRV_0002"]
    assert [r.corruption_reason for r in rej.collect()] == ["End Date before Start after SCD2 alignment"]


def plain_fold(bookings, history=()):
    """File by file: upsert, sort by (start, rate, driver), end each booking at the next start, remove those without time."""
    state, removed = {(b["vin"], b["driver_id"], b["start_date"]): b for b in history}, []
    for name in sorted({b["source_file"] for b in bookings}):
        state |= {(b["vin"], b["driver_id"], b["start_date"]): b for b in bookings if b["source_file"] == name}
        chain = sorted(state.values(), key=lambda b: (b["vin"], b["start_date"], b["daily_rate"], b["driver_id"]))
        state = {}
        for b, after in zip(chain, chain[1:] + [None]):
            end = after["start_date"] if after and after["vin"] == b["vin"] else b["end_date"]
            if end is not None and end <= b["start_date"]:
                removed.append(b)
            else:
                state[b["vin"], b["driver_id"], b["start_date"]] = b | {"end_date": end}
    return list(state.values()), removed


def made_up_bookings(seed, files, days, n=500, vins=6):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        start = 1704067200 + rng.randrange(days) * 86400
        end = "" if rng.random() < 0.3 else str(start + rng.randrange(-9, 9) * 86400)
        rows.append(("AB12CD3" + str(min(rng.randrange(vins), rng.randrange(vins))), "DRV_000" + str(rng.randrange(5)), str(start), end,
                     str(300 + rng.randrange(4) * 100), "North", "a{:02d}.csv".format(rng.choice(files))))
    return rows


@pytest.mark.parametrize("seed, days", [(7, 60), (8, 12), (9, 400)])
def test_fold_equals_plain_fold_in_one_or_two_runs(spark, seed, days):
    def chosen(rows):
        checked = assignments.checked_bookings(spark.createDataFrame(rows, FEED), _registry(spark, ["AB12CD3" + str(i) for i in range(6)]))
        return materialize(assignments.per_file_choice(checked.filter("reason is null")))

    def values(rows, *names):
        return sorted(tuple(str(r[n]) for n in ("vin", "driver_id", "start_date", "daily_rate", "source_file", *names)) for r in rows)

    history, plain_history = None, []
    for files in (range(8), range(8, 12)):
        new = chosen(made_up_bookings(seed + len(files), files, days))
        plain_history, plain_removed = plain_fold([r.asDict() for r in new.collect()], plain_history)
        history, removed = assignments.fold_bookings(new, history)
        history = materialize(history)
        assert values(history.collect(), "end_date") == values(plain_history, "end_date")
        assert values(removed.collect()) == values(plain_removed)
