"""Orders as they were known at a past moment equal a preparation of what was loaded by then."""

import datetime as dt

from shiplens.operators import prepare
from shiplens.plans import jobs
from shiplens.sources.tables import load_network, read_order_lines
from tests.builders import order_line, order_lines, small_network


def _rows(df):
    return sorted(map(str, df.collect()))


def test_any_moment_equals_the_preparation_of_its_loads(spark, odd_dir):
    network, lines = load_network(spark, odd_dir), read_order_lines(spark, odd_dir)
    for moment in ("2019-01-01T00:00:00", "2021-03-05T10:00:00", "2023-01-01T00:00:00"):
        loaded = lines.where(lines.ingested_at <= prepare.as_utc(moment))
        got = jobs.orders_as_of(spark, odd_dir, moment)
        assert _rows(got.drop("known_from", "known_until")) == _rows(prepare.prepare_orders(loaded, network))
    every = jobs.orders_as_of(spark, odd_dir)
    assert _rows(every.where("known_until is null").drop("known_from", "known_until")) == _rows(prepare.prepare_orders(lines, network))


def test_versions_end_when_the_next_is_loaded(spark):
    days = [dt.datetime(2023, 1, d, 12) for d in (1, 2, 5, 9)]
    lines = [
        order_line(1, ingested_at=days[0], units=1),
        order_line(1, ingested_at=days[1], units=2),
        order_line(1, ingested_at=days[1], units=2),  # identical repeat
        order_line(1, ingested_at=days[2], state_province="nowhere"),  # ends the version before, has no row itself
        order_line(1, ingested_at=days[3], units=4),
    ]
    got = prepare.order_history(order_lines(spark, lines), small_network(spark)).select("units", "known_from", "known_until").collect()
    assert sorted(tuple(r) for r in got if r.known_until) == [(1, days[0], days[1]), (2, days[1], days[2])]
    assert [(r.units, r.known_from) for r in got if not r.known_until] == [(4, days[3])]
