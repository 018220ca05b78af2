"""Row history and as-of joins against brute force, for any arrival order and replay."""

import datetime as dt
import random

from martlake.operators.cdc import ChangeSpec
from martlake.operators.history import latest_before
from martlake.session import new_run_dir
from martlake.sources.lakehouse import Lakehouse
from martlake.streaming.cdc import apply_change_stream, apply_history_stream, change_history
from martlake.streaming.files import file_stream

SPEC = ChangeSpec(keys=["id"], sequence="at", delete_when="op = 'DELETE'", columns=["v"])
SCHEMA = "id long, at timestamp, op string, v string"
START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _time(hours):
    return START + dt.timedelta(hours=hours)


def _changes(rng, count):
    """Made-up changes of few keys, one of them hot, with ties and repeated rows."""
    rows = [(rng.choice([1, 1, 1, 2, 3, 4]), _time(rng.randint(0, 120)), rng.choice(["INSERT", "UPDATE", "DELETE"]),
             rng.choice([None, "a", "b", "c"])) for _ in range(count)]
    return rows + rng.sample(rows, count // 5)


def _periods(changes):
    best = {}
    for key, at, op, v in changes:
        best[key, at] = max(best.get((key, at), (False, False, "")), (op == "DELETE", v is not None, v or ""))
    out = {}
    for (key, at), (deleted, present, v) in best.items():
        later = [t for k, t in best if k == key and t > at]
        if not deleted:
            out[key, at] = (v if present else None, min(later, default=None))
    return out


def _utc(t):
    return t and t.astimezone(dt.timezone.utc)


def test_stored_periods_equal_brute_force_in_any_arrival_order(spark):
    for seed in range(3):
        rng = random.Random(seed)
        changes = _changes(rng, 60)
        lake = Lakehouse(spark, new_run_dir(spark, f"test_history_{seed}"))
        folder = lake.path("changes")
        schema = spark.createDataFrame([], SCHEMA).schema
        seen = []
        for first in range(0, len(changes), 24):
            batch = changes[first:first + 24] + seen[:5]  # the last rows are replayed
            seen += batch
            spark.createDataFrame(batch, schema).write.mode("append").parquet(folder)
            table = apply_history_stream(lake, file_stream(spark, folder, "parquet", schema), SPEC, [], "periods")
            if seed == 1:
                table = change_history(lake, "periods", schema, SPEC).compact()
            got = {(r.id, _utc(r.valid_from)): (r.v, _utc(r.valid_to)) for r in table.filter("NOT _deleted").collect()}
            assert got == _periods(seen)
        current = apply_change_stream(lake, file_stream(spark, folder, "parquet", schema), SPEC, [], "state")
        open_ended = {r.id for r in table.filter("NOT _deleted AND valid_to IS NULL").collect()}
        assert open_ended == {r.id for r in current.filter("NOT _deleted").collect()}


def test_a_late_change_writes_only_the_period_it_splits(spark):
    lake = Lakehouse(spark, new_run_dir(spark, "test_split"))
    folder = lake.path("changes")
    schema = spark.createDataFrame([], SCHEMA).schema
    for rows in ([(1, _time(h), "UPDATE", f"v{h}") for h in (0, 50, 100)], [(1, _time(70), "UPDATE", "late")]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)
        apply_history_stream(lake, file_stream(spark, folder, "parquet", schema), SPEC, [], "periods")
    written = spark.read.parquet(change_history(lake, "periods", schema, SPEC).log).filter("batch_id = 1").collect()
    assert sorted((r.v, _utc(r.valid_from), _utc(r.valid_to)) for r in written) == [
        ("late", _time(70), _time(100)), ("v50", _time(50), _time(70))]


def test_latest_before_equals_brute_force(spark):
    rng = random.Random(5)
    events = {(rng.choice([1, 1, 2, 3]), _time(rng.randint(0, 200))): i for i in range(80)}
    asks = [(i, rng.choice([1, 1, 1, 2, 4, None]), rng.choice([None, *map(_time, range(0, 260, 3))])) for i in range(200)]
    asks += asks[:10]
    right = spark.createDataFrame([(k, t, v) for (k, t), v in events.items()] + [(None, _time(1), -1), (1, None, -2)],
                                  "k long, at timestamp, v long")
    left = spark.createDataFrame(asks, "row long, k long, at timestamp")
    got = sorted((r.row, r.found and r.found.v) for r in latest_before(left, right, ["k"], "at", "at", "found").collect())

    def best(key, at):
        early = [(t, v) for (k, t), v in events.items() if k == key and at is not None and t <= at]
        return max(early)[1] if early else None

    assert sorted(got, key=repr) == sorted(((row, best(k, at)) for row, k, at in asks), key=repr)
    assert latest_before(left, right.limit(0), ["k"], "at", "at", "found").filter("found IS NULL").count() == len(asks)
    assert latest_before(left.limit(0), right, ["k"], "at", "at", "found").count() == 0
