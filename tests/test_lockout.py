"""Test account lockouts against a reference state machine across arbitrary batch boundaries."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, pairwise
from random import Random
from types import SimpleNamespace

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall import commands
from footfall.streaming.lock_rules import ATTEMPT_COLUMNS, LockoutPolicy, LockTracker
from tests.support import NOON, at, stopping_before_commit
from tests.test_streaming import StreamHarness

MINUTE = 60_000_000
DAY = 24 * 60 * MINUTE


def reference_locks(attempts: list[tuple[int, int, bool]]) -> list[list[int]]:
    locks = []
    n_failures = 0
    level = 0
    previous_ts = None
    for ts, login_id, succeeded in sorted(attempts):
        if locks and ts < locks[-1][3]:
            locks[-1][4] += 1
            locks[-1][5] += succeeded
            continue
        if succeeded or (previous_ts is not None and ts - previous_ts > DAY):
            n_failures = level = 0
        n_failures = n_failures + (not succeeded)
        previous_ts = ts
        if n_failures == 5:
            n_failures, level = 0, level + 1
            locks.append(
                [
                    login_id,
                    level,
                    ts,
                    ts + min(480, 5 * 2 ** (level - 1)) * MINUTE,
                    0,
                    0,
                ]
            )
    return sorted(locks)


def run_lock_tracker(batches: list[list[tuple]]) -> list[list[int]]:
    """Run the tracker on simulated micro-batches, timing out as soon as the watermark allows."""
    tracker = LockTracker(LockoutPolicy(), timedelta(minutes=1), 0)
    locks_by_id = {}
    state = SimpleNamespace(hasTimedOut=False, getOption=None, timeout=0, watermark=0)
    state.update = lambda value: setattr(state, "getOption", value)
    state.remove = lambda: state.update(None)
    state.setTimeoutTimestamp = lambda value: setattr(state, "timeout", value)
    state.getCurrentWatermarkMs = lambda: state.watermark
    for batch in filter(None, batches):
        batch_pdf = pd.DataFrame(batch, columns=ATTEMPT_COLUMNS).assign(account_id=1)
        for changes in tracker.step((0,), [batch_pdf], state):
            for *lock, retracted, _ in changes.itertuples(index=False):
                locks_by_id[lock[0]] = None if retracted else lock
        state.watermark = max(state.watermark, (max(batch)[0] - MINUTE) // 1_000)
        if state.timeout < state.watermark:
            state.hasTimedOut = True
            assert not list(tracker.step((0,), [], state)) and state.getOption is None
            state.hasTimedOut = False
    return sorted(filter(None, locks_by_id.values()))


@settings(max_examples=200, deadline=None)
@given(st.integers(), st.sets(st.integers(0, 120), max_size=25))
def test_locks_are_independent_of_batching_even_with_tied_timestamps(seed, boundaries):
    rng = Random(seed)
    gaps = [0, 1, MINUTE, 5 * MINUTE, 480 * MINUTE, DAY, DAY + 1]
    times = accumulate(rng.choices(gaps, [9, 3, 4, 4, 4, 1, rng.random()], k=120))
    ids = rng.sample(range(999), 120)
    attempts = [
        (ts, n, int(rng.random() < 0.04)) for ts, n in zip(times, ids, strict=True)
    ]
    batches = [
        rng.sample(attempts[a:b], b - a)
        for a, b in pairwise([0, *sorted(boundaries), 120])
    ]
    assert run_lock_tracker(batches) == reference_locks(attempts)


def test_lock_duration_doubles_up_to_eight_hours():
    attempts = [(n // 5 * 481 * MINUTE, n, 0) for n in range(5 * 80)]
    minutes = [
        (end - start) // MINUTE
        for _, _, start, end, _, _ in run_lock_tracker([attempts])
    ]
    assert minutes == [5, 10, 20, 40, 80, 160, 320] + [480] * 73


def test_stream_recovers_from_crash_and_evicts_idle_account_state(spark, tmp_path):
    counts = defaultdict(int)

    def make_attempts(
        account_id: int, ts: datetime | None, n: int = 1, succeeded: bool = False
    ) -> list:
        counts[account_id] += n
        login_ids = range(
            100 * account_id + counts[account_id] - n + 1,
            100 * account_id + counts[account_id] + 1,
        )
        common_fields = {"account_id": account_id, "ts": ts, "succeeded": succeeded}
        return [{"login_id": login_id, **common_fields} for login_id in login_ids]

    stream = StreamHarness(spark, tmp_path, commands.stream_lockouts)
    before_epoch = datetime(1960, 1, 1)
    stream.run(
        logins=make_attempts(1, NOON, 6)
        + make_attempts(2, NOON, 5)
        + make_attempts(3, before_epoch, 5)
    )
    assert stream.stored("account_locks", "login_id", "n_blocked") == [
        (105, 1),
        (205, 0),
        (305, 0),
    ]

    # Same timestamp as account 2's other failures but sorts first, so it locks one attempt earlier.
    tied_failure = {"login_id": 200, "account_id": 2, "ts": NOON, "succeeded": False}
    retries = make_attempts(1, at(minutes=4), succeeded=True) + make_attempts(
        1, at(minutes=5), 4
    )
    with stopping_before_commit("account_locks"):
        stream.run(logins=[tied_failure, *retries, *make_attempts(1, None, 3)])
    stream.run(logins=make_attempts(1, at(days=1, minutes=5)))
    (query,) = stream.run(logins=make_attempts(4, at(days=3)) + make_attempts(2, NOON))

    columns = "login_id level locked_until n_blocked n_blocked_successes".split()
    assert stream.stored("account_locks", *columns) == [
        (105, 1, at(minutes=5), 2, 1),
        (115, 2, at(days=1, minutes=15), 0, 0),
        (204, 1, at(minutes=5), 1, 0),
        (305, 1, before_epoch + timedelta(minutes=5), 0, 0),
    ]
    assert stream.stored("late_attempts", "login_id") == [(206,)]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
