"""Minimal acyclic acceptors and their composition with a one-edit transducer, using NumPy within a single task."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tiffin.llm.ragged import lengths_to_offsets, expand_indices

# The alphabet is all Unicode code points plus one extra symbol, usable as an end-of-word marker.
END_MARK = 0x110000
_ALPHABET_SIZE = END_MARK + 1

# The transducer copies symbols, makes one edit, and copies the rest. EDITED is the only accepting state.
#   TO_REPLACE  --a:a--> TO_REPLACE      TO_REPLACE  --a:b, a < b--> EDITED
#   TO_DELETE   --a:a--> TO_DELETE       TO_DELETE   --a:epsilon--> DELETED + a
#   EDITED      --a:a--> EDITED          DELETED + a --b:b, b != a--> EDITED
# Only the last symbol in a run of repeats can be deleted, so at most one path links two strings, in one direction.
# Insertions and the remaining substitutions are the inverses of those paths.
TO_REPLACE, TO_DELETE, EDITED, DELETED = range(4)


@dataclass(frozen=True)
class Acceptor:
    """An acyclic finite-state acceptor, stored as arcs sorted by state and symbol.

    Summing ``skipped`` along a path gives its rank among the paths from the same root.
    All strings under a root have the same length, so the only final state is the one with no outgoing arcs.
    """

    roots: np.ndarray
    first_arc: np.ndarray
    keys: np.ndarray
    symbol: np.ndarray
    target: np.ndarray
    skipped: np.ndarray

    @classmethod
    def minimal(cls, strings: np.ndarray, roots: np.ndarray) -> Acceptor:
        """Build the minimal acceptor with one initial state per root, each accepting only that root's strings.

        ``strings`` holds one row of symbols per distinct string, padded with -1. Roots are numbered from 0.
        """
        nodes, levels = roots.astype(np.int64), []
        for symbols in strings.T:
            active = symbols >= 0
            arcs, nodes[active] = np.unique(
                nodes[active] * _ALPHABET_SIZE + symbols[active], return_inverse=True
            )
            levels.append(np.divmod(arcs, _ALPHABET_SIZE))

        # Minimize the trie bottom-up by merging nodes with identical outgoing arcs into one state.
        state_ids: dict[bytes, int] = {b"": 0}
        level_sizes = [int(roots.max()) + 1, *(len(parents) for parents, _ in levels)]
        level_states = np.zeros(level_sizes.pop(), np.int64)
        path_counts = np.ones_like(level_states)
        for parents, symbols in reversed(levels):
            arc_offsets = lengths_to_offsets(
                np.bincount(parents, minlength=level_sizes.pop())
            )
            path_offsets = lengths_to_offsets(path_counts)
            arcs = np.stack(
                [
                    symbols,
                    level_states,
                    path_offsets[:-1] - path_offsets[arc_offsets[parents]],
                ],
                axis=1,
            )
            packed, byte_offsets = (
                arcs.tobytes(),
                (arc_offsets * arcs.itemsize * 3).tolist(),
            )
            level_states = np.array(
                [
                    state_ids.setdefault(packed[start:end], len(state_ids))
                    for start, end in zip(byte_offsets, byte_offsets[1:])
                ]
            )
            path_counts = np.maximum(np.diff(path_offsets[arc_offsets]), 1)

        symbol, target, rank_offsets = (
            np.frombuffer(b"".join(state_ids), np.int64).reshape(-1, 3).T
        )
        out_degrees = np.array([len(arcs) for arcs in state_ids]) // (
            symbol.itemsize * 3
        )
        return cls(
            level_states,
            lengths_to_offsets(out_degrees),
            expand_indices(out_degrees)[0] * _ALPHABET_SIZE + symbol,
            symbol,
            target,
            rank_offsets,
        )

    def arcs_from(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``states`` and the arc index for every outgoing arc."""
        return _expand_ranges(self.first_arc[states], self.first_arc[states + 1])

    def arc_on(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the arc index (or insertion point) for each state and symbol, and whether the arc exists."""
        lookup_keys = states * _ALPHABET_SIZE + symbols
        arcs = np.searchsorted(self.keys, lookup_keys)
        return arcs, self.keys.take(arcs, mode="clip") == lookup_keys


class _Layer(NamedTuple):
    """The arcs of the composition that consume the n-th input symbol, with their input and output rank offsets."""

    source: np.ndarray
    target: np.ndarray
    skipped: np.ndarray


def find_one_edit_pairs(
    acceptor: Acceptor, initial_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find string pairs one edit apart by composing the acceptor, the transducer and the acceptor again.

    Each row of ``initial_states`` holds an input acceptor state, a transducer state and an output acceptor state.
    For every accepted pair, return its row index in ``initial_states`` and the ranks of its input and output strings.
    Each state of the composition is expanded once, however many prefixes and initial states lead to it.
    """
    states = initial_states
    layers = []
    accepting_masks = []
    while len(states):
        accepting_masks.append((states == (0, EDITED, 0)).all(axis=1))
        source, next_states, rank_offsets = _get_transitions(acceptor, states)
        states, target = _distinct_rows(next_states)
        layers.append(_Layer(source, target, rank_offsets))

    can_reach_final = np.zeros(0, bool)
    for depth, layer in reversed(list(enumerate(layers))):
        live_arcs = np.flatnonzero(can_reach_final[layer.target])
        live_arcs = live_arcs[np.argsort(layer.source[live_arcs])]
        layers[depth], can_reach_final = (
            _Layer(*(column[live_arcs] for column in layer)),
            accepting_masks[depth].copy(),
        )
        can_reach_final[layer.source[live_arcs]] = True

    origin = state = np.flatnonzero(can_reach_final)
    ranks = np.zeros((len(origin), 2), np.int64)
    matches = [(origin[:0], ranks[:0])]
    for layer, is_accepting in zip(layers, accepting_masks, strict=True):
        matches.append((origin[is_accepting[state]], ranks[is_accepting[state]]))
        path, arc = _expand_ranges(
            np.searchsorted(layer.source, state),
            np.searchsorted(layer.source, state, "right"),
        )
        origin = origin[path]
        state = layer.target[arc]
        ranks = ranks[path] + layer.skipped[arc]
    origins, pairs = zip(*matches, strict=True)
    return np.concatenate(origins), np.concatenate(pairs)


def _get_transitions(
    acceptor: Acceptor, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the source index, next state and rank offsets of every composition arc leaving ``states``."""
    source, input_arcs = acceptor.arcs_from(states[:, 0])
    symbol = acceptor.symbol[input_arcs]
    edit_state = states[source, 1]
    output_state = states[source, 2]
    matching_arcs, has_match = acceptor.arc_on(output_state, symbol)

    copy_indices = np.flatnonzero(has_match & (edit_state != DELETED + symbol))
    first_greater_arc = matching_arcs + has_match
    replace_indices, replacement_arcs = _expand_ranges(
        first_greater_arc,
        np.where(
            edit_state == TO_REPLACE,
            acceptor.first_arc[output_state + 1],
            first_greater_arc,
        ),
    )
    delete_indices = np.flatnonzero(edit_state == TO_DELETE)

    input_indices = np.concatenate([copy_indices, replace_indices, delete_indices])
    output_arcs = np.concatenate([matching_arcs[copy_indices], replacement_arcs])
    next_edit_states = [
        np.minimum(edit_state[copy_indices], EDITED),
        np.full(len(replacement_arcs), EDITED),
        DELETED + symbol[delete_indices],
    ]
    next_output_states = [acceptor.target[output_arcs], output_state[delete_indices]]
    next_states = np.stack(
        [
            acceptor.target[input_arcs[input_indices]],
            np.concatenate(next_edit_states),
            np.concatenate(next_output_states),
        ],
        axis=1,
    )
    rank_offsets = np.stack(
        [
            acceptor.skipped[input_arcs[input_indices]],
            np.pad(acceptor.skipped[output_arcs], (0, len(delete_indices))),
        ],
        axis=1,
    )
    return source[input_indices], next_states, rank_offsets


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, end)`` ranges into parallel arrays of range indices and values."""
    range_indices, offsets = expand_indices(ends - starts)
    return range_indices, starts[range_indices] + offsets


def _distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shape = rows.max(axis=0, initial=0) + 1
    keys, inverse = np.unique(np.ravel_multi_index(rows.T, shape), return_inverse=True)
    return np.stack(np.unravel_index(keys, shape), axis=1), inverse
