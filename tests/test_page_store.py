"""The stored page traffic over deliveries that are late, loaded again, broken
off or out of order."""

import datetime
import tempfile

import pytest

from tests.tables import SCHEMAS, at
from tidemark.plans.page_store import completed_loads, load_delivery, page_traffic

DAY = datetime.date(2026, 3, 2)
NEXT = datetime.date(2026, 3, 3)
LATER = datetime.date(2026, 3, 4)


def visits(spark, *rows):
    """Made-up visits: id, user, URL and seconds of event time."""
    return spark.createDataFrame([(i, u, url, at(s), at(s)) for i, u, url, s in rows], SCHEMAS["url_visits"])


def stored(spark, store):
    rows = page_traffic(spark, store).collect()
    return {(r.url, r.hour_start.hour): (r.visits, r.users, r.late_visits, r.first_load, r.last_load) for r in rows}


@pytest.fixture
def store():
    return tempfile.mkdtemp(prefix="page-store-")


def test_late_visits_correct_a_stored_hour(spark, store):
    first = visits(spark, (1, "ann", "/a", 10), (1, "ann", "/a", 10), (2, "bo", "/a", 20), (3, "bo", None, 30))
    second = visits(spark, (4, "ann", "/a", 40), (5, "cy", "/a", 50), (6, "cy", "/A", 60))
    assert load_delivery(first, store=store, day=DAY)
    assert stored(spark, store) == {("/a", 0): (2, 2, 0, DAY, DAY)}
    assert load_delivery(second, store=store, day=NEXT)
    expected = {("/a", 0): (4, 3, 2, DAY, NEXT), ("/A", 0): (1, 1, 0, NEXT, NEXT)}
    assert stored(spark, store) == expected
    for rows, day in ((first, DAY), (second, NEXT)):
        assert not load_delivery(rows, store=store, day=day)
    assert stored(spark, store) == expected


def test_a_load_that_broke_off_is_not_read(spark, store):
    load_delivery(visits(spark, (1, "ann", "/a", 10)), store=store, day=DAY)
    # What a load leaves that stops between its two tables.
    late = visits(spark, (2, "bo", "/a", 20))
    late.selectExpr("url", "date_trunc('hour', ts) AS hour_start", "user_id", "to_date(ts) AS day").write.partitionBy(
        "day"
    ).parquet(f"{store}/visitors/load={NEXT}-broken")
    assert set(completed_loads(spark, store)) == {DAY}
    assert load_delivery(late, store=store, day=NEXT)
    assert stored(spark, store) == {("/a", 0): (2, 2, 1, DAY, NEXT)}


def test_empty_deliveries_and_wrong_order(spark, store):
    assert stored(spark, store) == {}
    assert load_delivery(visits(spark, (1, "ann", None, 10)), store=store, day=DAY)
    assert stored(spark, store) == {}
    assert load_delivery(visits(spark, (2, "ann", "/a", 10)), store=store, day=LATER)
    with pytest.raises(ValueError):
        load_delivery(visits(spark, (3, "ann", "/a", 10)), store=store, day=NEXT)
    assert stored(spark, store) == {("/a", 0): (1, 1, 0, LATER, LATER)}
