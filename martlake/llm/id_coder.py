"""Range coder for token ids whose probabilities adapt to the ids already coded.

Ids are cut into blocks of ``BLOCK_IDS``, each coded from a fresh state.  The ids of a
block are dealt to lanes, runs of consecutive ids that advance together, one id at a
time, so each step is a few array operations.  All lanes learn from each other: what
is known at a step comes from the earlier steps of every lane.

An id is coded as up to three decisions.  The first tells whether it is the id that last
followed the previous two ids, the one that last followed the previous id, or neither;
its probabilities depend on how reliable both predictions have been, and it is left out
while neither has come true yet.  Other ids are coded by how often they occurred before,
and those that are new by their plain number.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 1 << 21
LANES = 4096
MAX_ID = (1 << 24) - 2

_U = np.uint64
_LOW = _U((1 << 32) - 1)
_FLOOR = _U(1 << 24)
_ODDS_BITS = _U(12)
_SECOND, _FIRST, _NEITHER = range(3)  # which prediction came true


class _Model:
    """Predictions and frequencies that all lanes of a block share.

    A prediction is kept as the id times four plus its trust, 0 to 3.
    """

    def __init__(self, lanes: int, largest: int):
        self.after_one = np.zeros(1 << 16, dtype=np.uint32)
        self.after_two = np.zeros(1 << 20, dtype=np.uint32)
        self.last = np.zeros(lanes, dtype=np.uint32)
        self.before = np.zeros(lanes, dtype=np.uint32)
        # How often each decision was taken, by the trust in both predictions and whether they agree.
        self.taken = np.ones((32, 3), dtype=np.int64)
        # Seen ids by number, how often each came, and the number of each id; number 0 stands for all new ids.
        self.ids = np.zeros(1, dtype=np.uint32)
        self.counts = np.ones(1, dtype=np.int64)
        self.number = np.zeros(largest + 1, dtype=np.int32)
        self.recent: list[np.ndarray] = []
        self.new: list[np.ndarray] = []
        self.refresh()

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """Look up both predictions of every lane.

        Returns the lanes that have a trusted one, and what their first decision depends on.
        """
        one = self.last * np.uint32(2654435761)
        self.slot1 = (one >> np.uint32(16)).astype(np.intp)
        self.slot2 = ((one ^ (self.before * np.uint32(2246822519))) >> np.uint32(12)).astype(np.intp)
        self.known1, self.known2 = self.after_one.take(self.slot1), self.after_two.take(self.slot2)
        asked = np.flatnonzero((self.known1 | self.known2) & np.uint32(3))
        known1, known2 = self.known1[asked], self.known2[asked]
        self.guess1, self.guess2 = known1 >> np.uint32(2), known2 >> np.uint32(2)
        trust = (known2 & np.uint32(3)) * np.uint32(4) + (known1 & np.uint32(3))
        return asked, (trust + np.uint32(16) * (self.guess1 == self.guess2)).astype(np.intp) * 3

    def learn(self, ids: np.ndarray, decision: np.ndarray) -> None:
        """Update both predictions: trust grows with hits; a miss replaces the guess."""
        self.taken += np.bincount(decision, minlength=96).reshape(32, 3)
        fresh = ids << np.uint32(2)
        for table, slot, known in ((self.after_one, self.slot1, self.known1), (self.after_two, self.slot2, self.known2)):
            trust = known - fresh  # of a hit; beyond 3 for a miss
            table[slot] = fresh + (trust < 4) * np.minimum(trust + np.uint32(1), np.uint32(3))
        self.before, self.last = self.last, ids

    def refresh(self) -> None:
        """Derive the probabilities of the next steps from all that was counted."""
        spread = (1 << int(_ODDS_BITS)) - 3
        odds = 1 + self.taken * spread // self.taken.sum(axis=1, keepdims=True)
        odds[:, _NEITHER] = spread + 3 - odds[:, :_NEITHER].sum(axis=1)
        self.odds, self.odds_start = odds.ravel().astype(_U), (np.cumsum(odds, axis=1) - odds).ravel().astype(_U)
        if self.recent:
            coded = np.bincount(np.concatenate(self.recent), minlength=len(self.counts))
            self.counts += coded
            ids, times = np.unique(np.concatenate([self.ids[:0], *self.new]), return_counts=True)
            self.number[ids] = np.arange(len(self.ids), len(self.ids) + len(ids))
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, times])
            # New ids are as likely as they were lately.
            old = int(coded[1:].sum())
            self.counts[0] = min(1 + int(self.counts[1:].sum()) * int(coded[0]) // (old + 1), 4 * BLOCK_IDS)
            self.recent, self.new = [], []
        self.size = self.counts.astype(_U)
        self.ends = np.cumsum(self.size)
        self.start = self.ends - self.size


class _Interval:
    """The range coder's interval per lane; whole 32-bit words leave it at a time."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, dtype=_U)
        self.range = np.full(lanes, (1 << 64) - 1, dtype=_U)

    def narrow(self, lane: np.ndarray, unit: np.ndarray, start: np.ndarray, size: np.ndarray | np.uint64) -> np.ndarray:
        """Keep ``[start, start + size)`` units; returns the lanes whose top word is settled."""
        low, span = self.low[lane] + unit * start, unit * size
        out = (low ^ (low + span - _U(1))) <= _LOW
        tight = span < _FLOOR
        if tight.any():
            tight &= ~out  # cut to one side of a word boundary
            span = np.where(tight, np.minimum(span, _FLOOR - (low & (_FLOOR - _U(1)))), span)
            out |= tight
        self.low[lane], self.range[lane] = low, span
        return lane[out]

    def shift(self, lane: np.ndarray, low: np.ndarray) -> None:
        self.low[lane] = low << _U(32)
        self.range[lane] <<= _U(32)


class _Writer(_Interval):
    def __init__(self, lanes: int, steps: int):
        super().__init__(lanes)
        self.words = np.zeros((lanes, steps * 3 + 2), dtype="<u4")
        self.used = np.zeros(lanes, dtype=np.int64)

    def code(self, lane: np.ndarray, unit: np.ndarray, start: np.ndarray, size: np.ndarray | np.uint64) -> None:
        out = self.narrow(lane, unit, start, size)
        used, low = self.used[out], self.low[out]
        self.words[out, used] = low >> _U(32)
        self.used[out] = used + 1
        self.shift(out, low)

    def decision(self, model: _Model, lane: np.ndarray, given: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        wanted = wanted[lane]
        taken = given + np.where(model.guess2 == wanted, _SECOND, np.where(model.guess1 == wanted, _FIRST, _NEITHER))
        self.code(lane, self.range[lane] >> _ODDS_BITS, model.odds_start.take(taken), model.odds.take(taken))
        return taken

    def seen(self, model: _Model, lane: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        number = model.number.take(wanted[lane])
        self.code(lane, self.range[lane] // model.ends[-1], model.start.take(number), model.size.take(number))
        return number

    def plain(self, lane: np.ndarray, ids: int, wanted: np.ndarray) -> np.ndarray:
        self.code(lane, self.range[lane] // _U(ids), wanted[lane].astype(_U), _U(1))
        return wanted[lane]

    def finish(self) -> bytes:
        for _ in range(2):
            self.words[np.arange(len(self.low)), self.used] = self.low >> _U(32)
            self.used += 1
            self.low <<= _U(32)
        filled = np.arange(self.words.shape[1]) < self.used[:, None]
        return self.used.astype("<u4").tobytes() + self.words[filled].tobytes()


class _Reader(_Interval):
    def __init__(self, lanes: int, payload: np.ndarray):
        super().__init__(lanes)
        self.words = payload[lanes:].astype(_U)
        self.next = np.cumsum(payload[:lanes], dtype=np.int64) - payload[:lanes]
        self.value = (self.words[self.next] << _U(32)) | self.words[self.next + 1]
        self.next += 2

    def take(self, lane: np.ndarray, unit: np.ndarray, start: np.ndarray, size: np.ndarray | np.uint64) -> None:
        out = self.narrow(lane, unit, start, size)
        place = self.next[out]
        self.value[out] = (self.value[out] << _U(32)) | self.words[place]
        self.next[out] = place + 1
        self.shift(out, self.low[out])

    def decision(self, model: _Model, lane: np.ndarray, given: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        unit = self.range[lane] >> _ODDS_BITS
        at = (self.value[lane] - self.low[lane]) // unit
        taken = given + (at >= model.odds_start.take(given + 1)) + (at >= model.odds_start.take(given + 2))
        self.take(lane, unit, model.odds_start.take(taken), model.odds.take(taken))
        return taken

    def seen(self, model: _Model, lane: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        unit = self.range[lane] // model.ends[-1]
        number = np.searchsorted(model.ends, (self.value[lane] - self.low[lane]) // unit, side="right")
        self.take(lane, unit, model.start.take(number), model.size.take(number))
        return number

    def plain(self, lane: np.ndarray, ids: int, wanted: np.ndarray) -> np.ndarray:
        unit = self.range[lane] // _U(ids)
        found = (self.value[lane] - self.low[lane]) // unit
        self.take(lane, unit, found, _U(1))
        return found.astype(np.uint32)


def _run(coder: _Writer | _Reader, by_step: np.ndarray, largest: int) -> None:
    """Code a block with a row of ids for each step and a column for each lane."""
    model = _Model(by_step.shape[1], largest)
    refresh = 1
    for step, wanted in enumerate(by_step, 1):
        asked, given = model.predict()
        decision = coder.decision(model, asked, given, wanted)
        which = decision - given
        got = np.empty_like(wanted)
        got[asked] = np.where(which == _SECOND, model.guess2, model.guess1)
        missed = np.ones(len(wanted), dtype=bool)
        missed[asked] = which == _NEITHER
        missed = np.flatnonzero(missed)
        number = coder.seen(model, missed, wanted)
        got[missed] = model.ids.take(number)
        model.recent.append(number)
        new = missed[number == 0]
        if len(new):
            got[new] = coder.plain(new, largest + 1, wanted)
            model.new.append(got[new])
        by_step[step - 1] = got
        model.learn(got, decision)
        if step == refresh:  # ever more rarely, as there is less to learn
            model.refresh()
            refresh += 1 + step // 8


def _shape(n: int) -> tuple[int, int]:
    """Steps and lanes of a block of ``n`` ids."""
    steps = -(-n // min(LANES, 1 + n // 512))
    return steps, -(-n // steps)


def encode_ids(ids: np.ndarray) -> list[tuple[int, bytes]]:
    """Blocks of (number of ids, payload) that hold ``ids`` in order."""
    if len(ids) and int(ids.max()) > MAX_ID:
        raise ValueError(f"token ids above {MAX_ID} cannot be coded")
    out: list[tuple[int, bytes]] = []
    for first in range(0, len(ids), BLOCK_IDS):
        part = ids[first:first + BLOCK_IDS].astype(np.uint32)
        steps, lanes = _shape(len(part))
        largest = int(part.max())
        grid = np.full(steps * lanes, part[-1])  # the last lane is filled up with its last id
        grid[:len(part)] = part
        writer = _Writer(lanes, steps)
        _run(writer, np.ascontiguousarray(grid.reshape(lanes, steps).T), largest)
        out.append((len(part), np.uint32(largest).astype("<u4").tobytes() + writer.finish()))
    return out


def decode_ids(blocks: list[tuple[int, bytes]]) -> list[np.ndarray]:
    """The ids of each block, in any number and order."""
    out: list[np.ndarray] = []
    for n, block in blocks:
        payload = np.frombuffer(block, dtype="<u4")
        grid = np.zeros(_shape(n), dtype=np.uint32)
        _run(_Reader(grid.shape[1], payload[1:]), grid, int(payload[0]))
        out.append(np.ascontiguousarray(grid.T).ravel()[:n])
    return out
