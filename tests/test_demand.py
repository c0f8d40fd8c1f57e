"""Demand reports over small made-up trips, worked out by hand or by a plain loop."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from cabtrail.operators.quantiles import grouped_quantiles
from cabtrail.plans import demand, fares

TRIPS = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "PULocationID int, DOLocationID int, passenger_count bigint"
)
START, END = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 3)


def at(seconds: int) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def made_up_trips(n: int, seed: int):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        pickup = rng.randrange(-3600, 50 * 3600, 60)
        dropoff = None if rng.random() < 0.05 else at(pickup + rng.randrange(-300, 7200))
        rows.append((rng.randint(1, 2), at(pickup), dropoff, rng.choice([1, 1, 2, None]), rng.choice([1, 2]), rng.choice([0, 1, 2, 3, None])))
    return rows + rows[: n // 5]


def test_balance_equals_a_plain_loop(spark):
    rows = made_up_trips(400, 1)
    events = defaultdict(Counter)
    for _, pickup, dropoff, start, end, _ in {r[:5] + (None,) for r in rows}:
        if not START <= pickup < END or dropoff is None or start is None or dropoff < pickup:
            continue
        events[start, pickup.replace(minute=0, second=0)]["left"] += 1
        if dropoff < END:
            events[end, dropoff.replace(minute=0, second=0)]["came"] += 1
    want, balance = set(), Counter()
    for (zone, hour), n in sorted(events.items()):
        balance[zone] += n["came"] - n["left"]
        want.add((zone, hour, n["left"], n["came"], balance[zone]))
    found = demand.taxi_balance(spark.createDataFrame(rows, TRIPS), START, END).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def most_pairs(times: list[int]) -> int:
    """By trying every way to pair the first pickup, or to leave it alone."""
    if len(times) < 2:
        return 0
    first, rest = times[0], times[1:]
    with_first = [1 + most_pairs(rest[:i] + rest[i + 1 :]) for i, t in enumerate(rest) if abs(t - first) <= 300]
    return max([most_pairs(rest), *with_first])


def test_shared_rides_are_the_most_pairs_possible(spark):
    # Pickups around full hours, where runs found within an hour meet those of the next.
    rng = random.Random(2)
    routes = {i: sorted(rng.choice([3600, 7200]) + rng.randrange(-900, 900, 50) for _ in range(rng.randint(1, 8))) for i in range(40)}
    rows = [(n, at(t), at(t + 600), i, 1, 1) for i, times in routes.items() for n, t in enumerate(times)]
    rows += [(9, at(3600), at(4000), 0, 1, 3), *rows[:5]]
    found = demand.shared_rides(spark.createDataFrame(rows, TRIPS), START, END).collect()
    assert {r.pickup_location: (r.trips, r.shared_pairs) for r in found} == {i: (len(t), most_pairs(t)) for i, t in routes.items()}


def test_daily_trends_fill_days_without_trips(spark):
    day = lambda n: dt.date(2025, 1, n)
    rows = [("A", day(1), 10.0, 20.0), ("A", day(1), 5.0, 0.0), ("A", day(16), 8.0, None), ("B", day(2), 1.0, 1.0)]
    trips = spark.createDataFrame(rows, "pickup_borough string, date date, fare double, tip_percent double")
    found = {(r.pickup_borough, r.date.day): r for r in demand.daily_trends(trips, day(1), day(16)).collect()}
    assert len(found) == 32
    first, empty, last = found["A", 1], found["A", 3], found["A", 16]
    assert (first.trips, first.total_fare, first.avg_tip_percent) == (2, 15.0, 10.0)
    assert (empty.trips, empty.total_fare, empty.avg_tip_percent) == (0, 0.0, None)
    assert (last.trips, last.total_fare, last.avg_tip_percent) == (1, 8.0, None)
    assert [found["A", n].trips_7d for n in range(1, 9)] == [None] * 6 + [2 / 7, 0]
    # A week earlier there is no average yet, then one of 2 / 7, then one of 0.
    assert [found["A", n].weekly_ratio for n in (13, 14, 15, 16)] == [None, 0, None, None]


def test_cube_means_are_over_trips(spark):
    rows = [(1, "A", 1, 8, 10.0, 1.0, 5.0, None), (1, "A", 1, 8, 20.0, 2.0, 5.0, 9.0), (2, "A", 3, 9, 60.0, 6.0, 5.0, 3.0)]
    trips = spark.createDataFrame(
        rows, "month int, pickup_borough string, day_of_week int, hour_of_day int, fare double, tip_percent double, trip_duration_min double, speed_mph double"
    )
    cube = {tuple(r)[:4]: r for r in demand.trip_cube(trips).collect()}
    # Both months share the borough, so 2 of the 16 subsets have one combination and the others two.
    assert len(cube) == 2 + 14 * 2
    whole = cube[None, None, None, None]
    assert (whole.trips, whole.total_fare, whole.avg_fare, whole.avg_tip_percent, whole.avg_speed_mph) == (3, 90.0, 30.0, 3.0, 6.0)
    assert cube[1, None, None, 8].avg_fare == 15.0


def test_forecast_never_reads_what_it_predicts(spark):
    hours = [at(3600 * n) for n in range(24 * 21)]
    first = START + dt.timedelta(days=14)
    table = lambda later: spark.createDataFrame(
        [("A", h, (h.hour if h < first else later) + 5 * (h.weekday() > 4)) for h in hours], "pickup_borough string, hour_start timestamp_ntz, trips int"
    )
    found, other = ({r.hour_start: r.predicted_trips for r in demand.forecast_demand(table(n), first).collect()} for n in (0, 99))
    assert found == other
    assert all(p is None if h < first else p == h.hour + 5 * (h.weekday() > 4) for h, p in found.items())


def test_quantiles_of_groups_equal_sorting(spark):
    rng = random.Random(3)
    groups = {1: [rng.choice([0.0, -2.5, 10.25, 1e6, rng.random()]) for _ in range(997)], 2: [4.0], None: [3.0, 1.0], 3: [-1.0] * 5 + [7.0] * 2}
    rows = [(k, v) for k, values in groups.items() for v in values] + [(2, None), (2, float("nan")), (4, None)]
    found = grouped_quantiles(spark.createDataFrame(rows, "k int, v double"), ["k"], "v", (0.25, 0.5, 0.75)).collect()
    rank = lambda values, p: sorted(values)[max(1, -(-len(values) * int(p * 100) // 100)) - 1]
    assert {r.k: tuple(r)[1:] for r in found} == {k: (len(v), *(rank(v, p) for p in (0.25, 0.5, 0.75))) for k, v in groups.items()}


@pytest.mark.parametrize("fare, unusual", [(13.0, False), (13.01, True), (5.0, False), (4.99, True)])
def test_a_fare_on_the_fence_is_no_outlier(spark, fare, unusual):
    # Quartiles 8 and 10 give fences at 5 and 13; the way back has a usual fare of its own.
    rows = [(1, 2, f) for f in (8.0, 8.0, 8.0, 9.0, 9.0, 10.0, 10.0, 10.0, fare)] + [(2, 1, 50.0)] * 3
    found = fares.route_outliers(spark.createDataFrame(rows, "PULocationID int, DOLocationID int, fare_amount double")).collect()
    assert [(r.fare_amount, r.lower, r.upper, r.route_trips) for r in found] == [(fare, 5.0, 13.0, 9)] * unusual
