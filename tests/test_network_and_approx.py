"""Graph and approximate queries against brute-force versions built in Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from flightmart.plans import entrypoints
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_airport_rank_is_the_stationary_walk(spark, request, folder):
    base = request.getfixturevalue(folder)
    con = duck(base)
    nodes = [r[0] for r in con.execute("select distinct airport_code from airports_data").fetchall()]
    w = defaultdict(float)
    for a, b, n in con.execute(
            "select departure_airport, arrival_airport, count(*) from flights "
            "where departure_airport <> arrival_airport "
            "and departure_airport in (select airport_code from airports_data) "
            "and arrival_airport in (select airport_code from airports_data) group by 1, 2").fetchall():
        w[(a, b)] += n
    out = defaultdict(float)
    for (a, _), n in w.items():
        out[a] += n
    n = len(nodes)
    r = {v: 1.0 / n for v in nodes}
    for _ in range(1000):
        dangling = sum(r[v] for v in nodes if out[v] == 0)
        nxt = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for (a, b), x in w.items():
            nxt[b] += 0.85 * r[a] * x / out[a]
        done = max(abs(nxt[v] - r[v]) for v in nodes) < 1e-15
        r = nxt
        if done:
            break
    got = {row["airport_code"]: row["rank"] for row in entrypoints.airport_rank(spark, base).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    for v in nodes:
        assert math.isclose(got[v], r[v], rel_tol=1e-7, abs_tol=1e-12), v


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_passengers_within_five_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    exact = {(d, a): n for d, a, n in duck(base).execute(
        "select cast(f.scheduled_departure as date), f.departure_airport, count(distinct t.passenger_id) "
        "from ticket_flights tf join tickets t on tf.ticket_no = t.ticket_no "
        "join flights f on tf.flight_id = f.flight_id group by 1, 2").fetchall()}
    got = {(r["date"], r["departure_airport"]): r["approx_passengers"]
           for r in entrypoints.approx_daily_distinct_passengers(spark, base).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_delay_quantiles_within_rank_bounds(spark, request, folder):
    base = request.getfixturevalue(folder)
    delays = defaultdict(list)
    for a, b, d in duck(base).execute(
            "select departure_airport, arrival_airport, "
            "(floor(epoch_us(actual_departure) / 1e6) - floor(epoch_us(scheduled_departure) / 1e6)) / 60.0 "
            "from flights where actual_departure is not null").fetchall():
        delays[(a, b)].append(d)
    rows = entrypoints.approx_route_delay_quantiles(spark, base).collect()
    assert {(r["departure_airport"], r["arrival_airport"]) for r in rows} == set(delays)
    for r in rows:
        values = sorted(delays[(r["departure_airport"], r["arrival_airport"])])
        n = len(values)
        assert r["num_flights"] == n
        for p, col in ((0.5, "p50_delay_minutes"), (0.9, "p90_delay_minutes")):
            target = math.ceil(p * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and any(abs(k - target) <= slack for k in ranks), (r, p)
