"""One alert per silence of a listing, whatever the batches. The observations are made up for the test."""

from __future__ import annotations

import datetime as dt

from roomtally import schemas
from roomtally.sources.store import Store
from roomtally.streaming import feeds, vanished

T0 = dt.datetime(2023, 1, 1)


def _row(listing, scraped, landed):
    fields = dict.fromkeys(schemas.LISTING_FIELDS) | {"id": listing}
    return ("a.csv", 1, T0 + dt.timedelta(days=scraped), T0 + dt.timedelta(days=landed), *fields.values())


LANDED = [
    [_row("returns", 0, 1), _row("stays", 0, 1), _row("stays", 5, 6), _row("late", 3, 6)],
    [_row("returns", 20, 21), _row("stays", 12, 13), _row("stays", 21, 22)],  # both alerts due on day 10 or 13
    [_row("late", 2, 23), _row("returns", 20, 24), _row("stays", 30, 31)],  # an older row and a copy
    [_row("stays", 39, 40)],
]
WANT = [("late", 3, 13), ("returns", 0, 10), ("returns", 20, 30)]


def test_alerts_across_restarts(spark, tmp_path):
    store, raised = Store(spark, str(tmp_path / "table")), []
    for i, rows in enumerate(LANDED):
        spark.createDataFrame(rows, schemas.LISTING_UPDATES).coalesce(1).write.parquet(str(tmp_path / "landing" / f"{i}"))
        stream = feeds.update_stream(spark, str(tmp_path / "landing" / "*"))
        vanished.vanished_listings(stream, store, str(tmp_path / "checkpoint"), max_silence=10 * 86_400)
        vanished.compact(store, f"compact {i}")
        raised.append(vanished.alerts(store).count())
    assert raised == [0, 2, 3, 3]
    found = sorted((r.id, (r.last_seen - T0).days, (r.due_at - T0).days) for r in vanished.alerts(store).collect())
    assert found == WANT
