import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from martlake.operators.cdc import ChangeSpec, apply_changes, current_rows, tombstones

SPEC = ChangeSpec(keys=["id"], sequence="seq", delete_when="op = 'DELETE'", columns=["addr"])
SCHEMA = "id long, seq long, op string, addr string"


def _apply_in_batches(spark, batches):
    state = None
    for batch in batches:
        state = apply_changes(spark.createDataFrame(batch, SCHEMA), SPEC, state).checkpoint()
    return state


def _current(state):
    return {r.id: r.addr for r in current_rows(state, SPEC).collect()}


def test_late_changes_deletes_and_ties(spark):
    batches = [
        [(1, 5, "UPDATE", "k1@5"), (2, 5, "DELETE", None), (3, 5, "DELETE", None),
         (4, 5, "UPDATE", "k4"), (4, 5, "DELETE", None), (5, 1, "INSERT", "x")],
        [(1, 3, "UPDATE", "k1@3"), (2, 3, "UPDATE", "k2@3"), (3, 7, "UPDATE", "k3@7"),
         (5, 2, "UPDATE", None), (6, 1, "delete", "lower-case delete is an update")],
    ]
    state = _apply_in_batches(spark, batches)
    assert _current(state) == {1: "k1@5", 3: "k3@7", 5: None, 6: "lower-case delete is an update"}
    assert {r.id for r in tombstones(state, SPEC).collect()} == {2, 4}


def _brute_force(changes):
    best = {}
    for key, seq, op, addr in changes:
        rank = (seq, op == "DELETE", addr is not None, addr or "")
        if key not in best or rank > best[key][0]:
            best[key] = (rank, op, addr)
    return {k: v[2] for k, v in best.items() if v[1] != "DELETE"}


changes_strategy = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 5), st.sampled_from(["INSERT", "UPDATE", "DELETE"]),
              st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))),
    min_size=1, max_size=12)


@settings(max_examples=15, deadline=None)
@given(changes=changes_strategy, cut=st.integers(0, 12), replay=st.booleans())
def test_result_does_not_depend_on_batching_order_or_replay(spark, changes, cut, replay):
    cut = min(cut, len(changes))
    batches = [changes[:cut], changes[cut:]]
    if replay:
        batches.append(changes[:cut])
    batches = [list(reversed(b)) for b in batches if b]
    assert _current(_apply_in_batches(spark, batches)) == _brute_force(changes)


def test_sequence_may_be_a_timestamp(spark):
    t = dt.datetime(2024, 1, 1)
    spec = ChangeSpec(keys=["id"], sequence="at", delete_when="op = 'DELETE'", columns=["addr"])
    df = spark.createDataFrame([(1, t, "UPDATE", "new"), (1, t - dt.timedelta(days=1), "UPDATE", "old")],
                               "id long, at timestamp, op string, addr string")
    assert [r.addr for r in current_rows(apply_changes(df, spec), spec).collect()] == ["new"]
