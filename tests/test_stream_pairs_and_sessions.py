"""Streams that match two halves of an order, and that group events into sessions; all rows are made up."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.operators.tables import read_table
from starmart.plans.visitor_sessions import judge_events
from starmart.sources.schemas import ORDER_DETAILS, ORDER_HEADERS
from starmart.streaming import matching, visitors

AT = "2026-01-0{} 00:00:00"


def test_halves_match_in_any_order_and_wait_no_longer_than_told(spark, tmp_path):
    one = Decimal("1.00")
    header = lambda i: spark.createDataFrame([(i, i * 10, None, dt.date(2024, 1, i) if i < 3 else None, *[None] * 10)], ORDER_HEADERS.schema)
    lines = lambda *ids: spark.createDataFrame([(i, 7, one, 1, 0.5) for i in ids], ORDER_DETAILS.schema)
    # Order 1 comes first with its header, 2 with its lines, 3 without lines, 4 without header; the lines of 5 come too late.
    drops = [(header(1), None), (None, lines(2, 2, 4)), (header(2), lines(1)), (header(3), None), (header(5), None)]
    landings = str(tmp_path / "headers"), str(tmp_path / "lines")

    def step():
        matching.match_streams(spark, *landings, str(tmp_path), wait="2 days").awaitTermination()

    for day, drop in enumerate(drops, 1):
        for rows, landing, spec in zip(drop, landings, (ORDER_HEADERS, ORDER_DETAILS), strict=True):
            if rows is not None:
                matching.land(rows, landing, AT.format(day))
            else:
                matching.land_clock(spark, landing, spec, AT.format(day))
        step()
        step()
    matching.land(lines(5), landings[1], "2026-01-09 00:00:00")
    matching.land_clock(spark, landings[0], ORDER_HEADERS, "2026-01-30 00:00:00")
    matching.land_clock(spark, landings[1], ORDER_DETAILS, "2026-01-30 00:00:00")
    step()
    matched = sorted((r.order_id, r.customer_id, r.discount, r.state) for r in read_table(spark, str(tmp_path / "matched")).collect())
    assert matched == [(1, 10, 0.5, "matched"), (2, 20, 0.5, "matched"), (2, 20, 0.5, "matched")]
    aside = sorted((r.order_id, r.customer_id or 0, r.product_id or 0, r.state) for r in read_table(spark, str(tmp_path / "unmatched")).collect())
    assert aside == [(3, 30, 0, "no_lines"), (4, 0, 7, "no_header"), (5, 0, 7, "no_header"), (5, 50, 0, "no_lines")]
    # What waited is forgotten when its time is up.
    waiting = {name: read_table(spark, str(tmp_path / "waiting" / name)) for name in ("rows", "clocks")}
    last = waiting["clocks"].agg(F.max("stream_batch")).first()[0]
    assert waiting["rows"].where(F.col("stream_batch") == last - 1).count() > 0
    assert waiting["rows"].where(F.col("stream_batch") == last).count() == 0


def _event(number, minutes, user=1, kind="view"):
    at = None if minutes is None else dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minutes)
    return (number, at, user, kind, None, None)


def test_sessions_grow_over_restarts_and_late_events_are_set_aside(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    drops = [
        [_event(1, 0), _event(2, 30, kind="purchase"), _event(2, 30, kind="purchase"), _event(3, 0, user=2)],
        # Event 5 joins two sessions of visitor 1; 6 and 7 are incomplete.
        [_event(4, 85), _event(5, 58), _event(6, None), _event(7, 60, user=None), _event(8, 100, user=2, kind="Purchase")],
        # Event 10 is exactly a day late, which is allowed, and 11 is later than that.
        [_event(9, 3000, user=3), _event(10, 1560), _event(11, 1559), _event(12, 1590)],
    ]
    for rows in drops:
        spark.createDataFrame(rows, visitors.EVENTS).coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):
            visitors.stream_visitor_sessions(spark, visitors.event_stream(spark, landing), out, f"{out}-checkpoint").awaitTermination()
    minutes = lambda t: int((t - dt.datetime(2024, 1, 1)).total_seconds() // 60)
    found = sorted((r.user_id, minutes(r.started_at), minutes(r.ended_at), r.events, r.purchases) for r in visitors.current_sessions(spark, out).collect())
    assert found == [(1, 0, 85, 4, 1), (1, 1560, 1590, 2, 0), (2, 0, 0, 1, 0), (2, 100, 100, 1, 0), (3, 3000, 3000, 1, 0)]
    assert {r.event_id: r.status for r in read_table(spark, f"{out}/set_aside").collect()} == {6: "incomplete", 7: "incomplete", 11: "late"}
    # Sessions that no event can extend are no longer held.
    held = read_table(spark, f"{out}/open_events").where(F.col("stream_batch") == 2)
    assert {r.user_id for r in held.where("ts < '2024-01-02'").collect()} == set()


def test_an_event_is_not_late_for_another_with_its_own_id(spark):
    rows = spark.createDataFrame([_event(1, 5000), _event(1, 0), _event(2, 0)], visitors.EVENTS)
    assert sorted((r.event_id, r.status) for r in judge_events(rows).collect()) == [(1, "kept"), (1, "kept"), (2, "late")]
