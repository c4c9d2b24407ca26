from logweave.plans.sensors import bill_from_pairs, heating_bill_of, heating_pairs
from logs import BASE_MS, readings_log

INSIDE = [(100, -20), (1000, 34), (4500, 26), (9500, 32), (14500, 34), (19900, 30), (29000, 30),
          (60000, 25)]
OUTSIDE = [(4000, 10), (9000, 12), (14900, 40), (20100, 20), (26000, 20), (60000, 25)]


def fixture_log(spark):
    return readings_log(spark, {"temp-indoor": INSIDE, "temp-outdoor": OUTSIDE})


def test_clamped_and_signed_bill(spark):
    log = fixture_log(spark)
    clamped = {r.time_ms - BASE_MS: (r.difference, r.bill)
               for r in heating_bill_of(log, clamp=True).collect()}
    signed = {r.time_ms - BASE_MS: r.bill for r in heating_bill_of(log, clamp=False).collect()}
    assert sorted(clamped) == [4500, 9500, 14900, 20100]
    assert clamped[4500] == (20.0, 0.0)
    assert clamped[9500][1] == 100000.0
    assert clamped[14900] == (-6.0, 100000.0)
    assert clamped[20100][1] == 152000.0
    assert signed[14900] == 67600.0
    assert signed[20100] == 119600.0


def test_far_apart_windows_do_not_pair(spark):
    pairs = heating_pairs(fixture_log(spark)).collect()
    times = {r.time_ms - BASE_MS for r in pairs}
    assert 29000 not in times and 26000 not in times


def test_bill_order_breaks_ties_by_windows(spark):
    rows = [("s", 10, 0, 1000, 2.0), ("s", 0, 5, 1000, 3.0), ("s", 0, 0, 3000, 1.0)]
    pairs = spark.createDataFrame(rows, "sensor_id string, indoor_window_ms long, "
                                        "outdoor_window_ms long, time_ms long, difference double")
    got = {(r.indoor_window_ms, r.outdoor_window_ms): r.bill for r in bill_from_pairs(pairs).collect()}
    # (0, 5) comes first at time 1000, then (10, 0) adds 2 * 0, then 1.0 * 2000.
    assert got == {(0, 5): 0.0, (10, 0): 0.0, (0, 0): 2000.0}
