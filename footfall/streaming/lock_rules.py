"""The lockout policy for failed logins, and the state update function that applies it.

Timestamps are microseconds since the Unix epoch.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

# Pickle this module by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each login attempt is a row of these three integers, which also define the sort order.
ATTEMPT_COLUMNS = ["at", "login_id", "succeeded"]
STATE_SCHEMA = "accounts array<array<bigint>>"
CHANGE_SCHEMA = """
    login_id bigint, level bigint, locked_at bigint, locked_until bigint, n_blocked bigint,
    n_blocked_successes bigint, withdrawn boolean, account_id bigint"""

_MICROSECOND = timedelta(microseconds=1)
_MIN_TIMESTAMP = -(2**62)


class Lock(NamedTuple):
    """An account lock, identified by the failed login that triggered it."""

    login_id: int
    level: int
    locked_at: int
    locked_until: int
    n_blocked: int = 0
    n_blocked_successes: int = 0


class AccountState(NamedTuple):
    """The state needed to evaluate an account's next login attempt."""

    failures: int = 0
    level: int = 0
    last_at: int = _MIN_TIMESTAMP
    lock: Lock = Lock(0, 0, _MIN_TIMESTAMP, _MIN_TIMESTAMP)


@dataclass(frozen=True)
class LockoutPolicy:
    """Locks an account for ``first_lock`` after ``max_failures`` failures, doubling on each repeat.

    Attempts during a lock are blocked and neither count as failures nor extend it. A success, or a
    gap longer than ``memory`` between unblocked attempts, resets the failure count and lock level.
    """

    max_failures: int = 5
    first_lock: timedelta = timedelta(minutes=5)
    longest_lock: timedelta = timedelta(hours=8)
    memory: timedelta = timedelta(hours=24)

    def play(
        self, state: AccountState, attempts: np.ndarray
    ) -> tuple[AccountState, dict[int, Lock]]:
        """Apply sorted ``attempts`` and return the new state and the locks they create or update.

        Blocked attempts are skipped by binary search, so an attack costs about ``max_failures``
        iterations per lock.
        """
        failures, level, last_at, lock = state
        timestamps = np.ascontiguousarray(attempts[:, 0])
        reset_after = self.memory // _MICROSECOND
        locks, index = {}, 0
        while index < len(attempts):
            ts, login_id, succeeded = attempts[index].tolist()
            if ts < lock.locked_until:
                blocked = attempts[
                    index : np.searchsorted(timestamps, lock.locked_until), 2
                ]
                locks[lock.login_id] = lock = lock._replace(
                    n_blocked=lock.n_blocked + len(blocked),
                    n_blocked_successes=lock.n_blocked_successes + int(blocked.sum()),
                )
                index += len(blocked)
                continue
            if succeeded or ts - last_at > reset_after:
                failures = level = 0
            failures = failures + 1 - succeeded
            last_at = ts
            index = index + 1
            if failures == self.max_failures:
                failures, level = 0, level + 1
                locks[login_id] = lock = Lock(
                    login_id, level, ts, ts + self._length(level)
                )
        return AccountState(failures, level, last_at, lock), locks

    def matters_until(self, state: AccountState) -> int:
        """Return the expiry time of ``state``, after which it no longer affects new attempts."""
        has_history = state.failures or state.level
        history_expires_at = state.last_at + (
            self.memory // _MICROSECOND if has_history else 0
        )
        return max(history_expires_at, state.lock.locked_until)

    def _length(self, level: int) -> int:
        backoff = self.first_lock // _MICROSECOND << min(level - 1, 62)
        return min(backoff, self.longest_lock // _MICROSECOND)


class _Account(NamedTuple):
    """An account's finalized state as of ``settled_until``, plus its pending attempts since."""

    forget_after_ms: int = 0
    settled_until: int = _MIN_TIMESTAMP
    standing: AccountState = AccountState()
    pending: np.ndarray = np.empty((0, len(ATTEMPT_COLUMNS)), np.int64)

    def packed(self) -> list[int]:
        *timestamps, (*state_values, lock), pending = self
        return [*timestamps, *state_values, *lock, *pending.ravel().tolist()]

    @classmethod
    def unpacked(cls, values: list[int]) -> "_Account":
        expires_at_ms, settled_until, failures, level, last_at, *rest = values
        lock = Lock(*rest[: len(Lock._fields)])
        pending = rest[len(Lock._fields) :]
        state = AccountState(failures, level, last_at, lock)
        attempts = np.array(pending, np.int64).reshape(-1, len(ATTEMPT_COLUMNS))
        return cls(expires_at_ms, settled_until, state, attempts)


@dataclass(frozen=True)
class LockTracker:
    """Applies a lockout policy to batches of login attempts for a bounded group of accounts.

    Attempts within ``lateness`` of an account's latest attempt stay pending, since others may still
    arrive out of order. They are replayed with the next batch, and a lock that no longer applies is
    retracted as ``withdrawn``. Locks are thus emitted immediately, yet results are independent of
    batch boundaries. No account state is evicted before the watermark passes ``first_timeout``.
    """

    policy: LockoutPolicy
    lateness: timedelta
    first_timeout: int

    def step(
        self, _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Update the group state and yield lock changes in ``CHANGE_SCHEMA``; none on a timeout."""
        (serialized,) = state.getOption or ([],)
        accounts = {
            account_id: _Account.unpacked(values) for account_id, *values in serialized
        }
        changes = []
        for account_id, new_attempts in (
            () if state.hasTimedOut else _group_by_account(batches)
        ):
            previous = accounts.get(account_id, _Account())
            accounts[account_id], account_changes = self._advanced(
                previous, new_attempts
            )
            changes += [(*change, account_id) for change in account_changes]

        watermark = state.getCurrentWatermarkMs()
        unexpired = {
            key: acct
            for key, acct in accounts.items()
            if acct.forget_after_ms >= watermark
        }
        if unexpired:
            state.update(
                (
                    [
                        [account_id, *acct.packed()]
                        for account_id, acct in unexpired.items()
                    ],
                )
            )
            state.setTimeoutTimestamp(
                min(acct.forget_after_ms for acct in unexpired.values())
            )
        else:
            state.remove()
        if changes:
            yield pd.DataFrame(
                changes, columns=[*Lock._fields, "withdrawn", "account_id"]
            )

    def _advanced(
        self, account: _Account, new_attempts: np.ndarray
    ) -> tuple[_Account, list[tuple]]:
        _, settled_until, settled_state, pending = account
        _, emitted_locks = self.policy.play(settled_state, pending)

        attempts = np.concatenate([pending, new_attempts])
        attempts[:, 0] = np.maximum(attempts[:, 0], settled_until)
        attempts = attempts[np.lexsort((attempts[:, 1], attempts[:, 0]))]
        settled_until = max(
            settled_until, int(attempts[-1, 0]) - self.lateness // _MICROSECOND
        )
        n_settled = np.searchsorted(attempts[:, 0], settled_until)
        settled_state, locks = self.policy.play(settled_state, attempts[:n_settled])
        latest_state, pending_locks = self.policy.play(
            settled_state, attempts[n_settled:]
        )
        locks |= pending_locks

        expires_at_ms = (
            max(self.policy.matters_until(latest_state), self.first_timeout) // 1_000
            + 1
        )
        changes = [
            (*lock, login_id not in locks)
            for login_id, lock in (emitted_locks | locks).items()
        ]
        return (
            _Account(expires_at_ms, settled_until, settled_state, attempts[n_settled:]),
            changes,
        )


def _group_by_account(
    batches: Iterable[pd.DataFrame],
) -> Iterator[tuple[int, np.ndarray]]:
    rows = np.concatenate(
        [batch[["account_id", *ATTEMPT_COLUMNS]] for batch in batches]
    )
    rows = rows[rows[:, 0].argsort()]
    account_ids, start_indices = np.unique(rows[:, 0], return_index=True)
    return zip(
        account_ids.tolist(), np.split(rows[:, 1:], start_indices[1:]), strict=True
    )
