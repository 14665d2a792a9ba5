"""Batched forward-backward inference for a linear-chain conditional random field (CRF)."""

from collections.abc import Iterator

import numpy as np

from stageflow.llm.arrays import sizes_to_offsets, concat_ranges


def forward_backward(
    scores: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
    count_moves: bool = True,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return per-position label marginals and, if ``count_moves`` is set, expected transition counts for training.

    ``scores`` has one row of log-potentials per position, and ``offsets`` delimits the sequences. Rows are put in
    time-major order, longest sequence first, so that one matrix product advances all sequences by a step.
    """
    lengths = np.diff(offsets)
    steps = concat_ranges(0, lengths)
    step_offsets = sizes_to_offsets(np.bincount(steps, minlength=1))
    packed_indices = step_offsets[steps] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    boundaries = step_offsets.tolist()

    def iter_step_slices(direction: int) -> Iterator[tuple[slice, slice]]:
        """Yield the (previous, current) row slices for each time step after the first."""
        for step in range(1, len(boundaries) - 1)[::direction]:
            previous_start, start, end = boundaries[step - 1 : step + 2]
            yield slice(previous_start, previous_start + end - start), slice(start, end)

    potentials = np.empty_like(scores)
    potentials[packed_indices] = np.exp(scores - scores.max(axis=1, keepdims=True))
    weights = np.exp(transitions - transitions.max()).astype(scores.dtype)
    ones = np.ones((len(weights), 1), scores.dtype)

    forward = potentials.copy()
    for previous, current in iter_step_slices(1):
        alpha = (forward[previous] @ weights) * potentials[current]
        forward[current] = alpha / (alpha @ ones)
    backward = np.ones_like(potentials)
    for previous, current in iter_step_slices(-1):
        beta = (backward[current] * potentials[current]) @ weights.T
        backward[previous] = beta / (beta @ ones)

    expected_transitions = None
    if count_moves:
        target_positions = np.flatnonzero(steps)
        left = forward[packed_indices[target_positions - 1]]
        right = (backward * potentials)[packed_indices[target_positions]]
        expected_transitions = weights * (
            left.T @ (right / (((left @ weights) * right) @ ones))
        )
    forward *= backward
    forward /= forward @ ones
    return forward.take(packed_indices, axis=0), expected_transitions
