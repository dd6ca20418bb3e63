"""Deficit round-robin (Shreedhar and Varghese 1995) over token queues, with random access to any round.

In each round, every queue is credited its quantum and emits as many whole tokens as its credit covers. The
fractional remainder is its deficit, which carries over to the next round. The quanta sum to one window and
are redistributed whenever a queue is exhausted. Credit grows linearly in between, so the state at any round
can be computed from a table with one row per queue, and tasks can run independently.

A queue can represent any number of sources, stored as the leaves of a binary tree. Each node splits its
allocation between its two children in proportion to their token counts, carrying over fractions in the
same way. A source therefore only needs the subtree sizes along its own path to the root.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Credit uses fixed-point integer arithmetic so that results are identical across executors.
CREDIT_PER_TOKEN = 1 << 16


@dataclass(frozen=True)
class Paths:
    """Leaf-to-root paths, indexed by level and source: node token count, left subtree token count and branch taken."""

    total: np.ndarray
    left: np.ndarray
    is_right: np.ndarray

    @classmethod
    def of(cls, leaf_indices: np.ndarray, sizes: np.ndarray) -> Paths:
        """Build paths from each source's leaf index and the subtree sizes from that leaf to the root."""
        child_sizes, total = sizes.T[:-1], sizes.T[1:]
        is_right = (leaf_indices >> np.arange(len(child_sizes))[:, None] & 1).astype(
            bool
        )
        return cls(
            total, np.where(is_right, total - child_sizes, child_sizes), is_right
        )

    def __getitem__(self, sources: np.ndarray) -> Paths:
        return Paths(
            self.total[:, sources], self.left[:, sources], self.is_right[:, sources]
        )

    def position_in_queue(self, positions: np.ndarray) -> np.ndarray:
        """Map a token position within each source to its position in the tree's interleaved queue."""
        for total, left, is_right in zip(
            self.total, self.left, self.is_right, strict=True
        ):
            quotient, remainder = _multiply_divmod(
                positions + ~is_right, total, np.where(is_right, total - left, left)
            )
            positions = quotient - (~is_right & (remainder == 0))
        return positions

    def own_turn(self, token_range: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map a queue's token range for one turn to the source's token range and its offset within that turn."""
        turn_offset = np.zeros_like(token_range[0])
        for total, left, is_right in zip(
            self.total[::-1], self.left[::-1], self.is_right[::-1], strict=True
        ):
            left_range, _ = _multiply_divmod(token_range, left, total)
            turn_offset += is_right * (left_range[1] - left_range[0])
            token_range = np.where(is_right, token_range - left_range, left_range)
        return token_range, turn_offset


@dataclass(frozen=True)
class RoundRobin:
    """A deficit round-robin schedule, divided into phases of consecutive rounds with the same quanta.

    ``credits`` (at the start of the phase) and ``quanta`` are indexed by phase and queue.
    """

    window: int
    sizes: np.ndarray
    first_rounds: np.ndarray
    credits: np.ndarray
    quanta: np.ndarray

    @classmethod
    def over(
        cls, sizes: Sequence[int], weights: Sequence[float], window: int
    ) -> RoundRobin:
        """Build a schedule that drains queues of ``sizes`` tokens in proportion to positive ``weights``."""
        sizes = np.array(sizes, np.int64)
        first_rounds = [0]
        credits = [np.zeros_like(sizes)]
        quanta = []
        while (
            active := (remaining_credit := sizes * CREDIT_PER_TOKEN - credits[-1]) > 0
        ).any():
            shares = np.array(weights, float) * active
            quantum = np.maximum(
                np.rint(shares / shares.sum() * window * CREDIT_PER_TOKEN), active
            ).astype(np.int64)
            num_rounds = int((-(-remaining_credit[active] // quantum[active])).min())
            quanta.append(quantum)
            first_rounds.append(first_rounds[-1] + num_rounds)
            credits.append(credits[-1] + num_rounds * quantum)
        return cls(
            window,
            sizes,
            np.array(first_rounds),
            np.array(credits),
            np.array([*quanta, np.zeros_like(sizes)]),
        )

    def sent_before(self, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted before each of the given rounds."""
        phases = np.searchsorted(self.first_rounds, rounds, "right") - 1
        credit = (
            self.credits[phases]
            + (rounds - self.first_rounds[phases])[:, None] * self.quanta[phases]
        )
        return np.minimum(credit // CREDIT_PER_TOKEN, self.sizes)

    def round_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the round in which each queue emits the token at the given position."""
        threshold = (positions + 1) * CREDIT_PER_TOKEN - 1
        phases = (self.credits[:, queues] <= threshold).sum(axis=0) - 1
        return (
            self.first_rounds[phases]
            + (threshold - self.credits[phases, queues]) // self.quanta[phases, queues]
        )

    def cut(
        self,
        queues: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        paths: Paths | None = None,
    ) -> Iterator[np.ndarray]:
        """Split source token spans at turn and window boundaries, yielding one piece per unfinished span at a time.

        Without ``paths``, each queue is a single source. The rows of each result are: span index, start within
        the span, length, window index and offset within the window.
        """
        span_ids = np.arange(len(queues))
        starts = np.zeros(len(queues), np.int64)
        paths = paths or Paths.of(starts, starts[:, None])
        while (unfinished := starts < lengths[span_ids]).any():
            span_ids = span_ids[unfinished]
            starts = starts[unfinished]
            queue = queues[span_ids]
            position = positions[span_ids] + starts
            rows = np.arange(len(span_ids))
            rounds = self.round_of(
                queue, (path := paths[span_ids]).position_in_queue(position)
            )
            before = self.sent_before(rounds)
            after = self.sent_before(rounds + 1)
            (turn_start, turn_end), turn_offset = path.own_turn(
                np.array([before[rows, queue], after[rows, queue]])
            )
            already_served = np.arange(len(self.sizes)) < queue[:, None]
            global_position = (
                np.where(already_served, after, before).sum(axis=1)
                + turn_offset
                + position
                - turn_start
            )
            window_id, offset = np.divmod(global_position, self.window)
            piece_lengths = np.minimum.reduce(
                [lengths[span_ids] - starts, turn_end - position, self.window - offset]
            )
            yield np.array([span_ids, starts, piece_lengths, window_id, offset])
            starts = starts + piece_lengths


def _multiply_divmod(
    values: np.ndarray, numerator: np.ndarray, denominator: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``divmod(values * numerator, denominator)`` exactly, even if the product overflows.

    The quotient is estimated in floating point and corrected using the residual, which does not overflow.
    """
    estimate = (values * (numerator / denominator)).astype(np.int64)
    correction, remainder = np.divmod(
        values * numerator - estimate * denominator, denominator
    )
    return estimate + correction, remainder
