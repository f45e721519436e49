"""Batched forward-backward inference for a linear-chain conditional random field (CRF).

Sequences are concatenated; the ``is_start`` mask marks the first position of each one.
"""

import numpy as np

_BLOCK_SIZE = 48
_CONVERGENCE_TOLERANCE = 1e-14


def _compute_forward_messages(
    evidence: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute each position's forward message: its label distribution given earlier positions.

    Sweeps are vectorised across blocks of positions, so a long sequence takes no more steps than a
    short one. Each sweep passes a block's last message to the next block, which is recomputed if
    its incoming message changed. The fixed point equals the result of the sequential recursion.
    """
    length, n_labels = evidence.shape
    n_blocks = -(-length // _BLOCK_SIZE)
    padding = n_blocks * _BLOCK_SIZE - length
    padded = np.pad(evidence, ((0, padding), (0, 0)), constant_values=1)
    block_evidence = padded.reshape(n_blocks, _BLOCK_SIZE, n_labels).transpose(1, 2, 0)
    restarts = np.pad(is_start, (0, padding)).reshape(n_blocks, _BLOCK_SIZE).T
    messages = np.empty((n_blocks, _BLOCK_SIZE, n_labels))
    block_inputs = np.full((n_labels, n_blocks + 1), 1 / n_labels)
    stale = np.arange(n_blocks)
    while len(stale):
        message = block_inputs[:, stale]
        buffer = block_evidence.take(stale, axis=2)
        for step_values, restart in zip(buffer, restarts[:, stale]):
            incoming = np.where(restart, 1 / n_labels, message)
            message = transitions.T @ (incoming * step_values)
            message /= message.sum(axis=0)
            step_values[:] = incoming
        messages[stale] = buffer.transpose(2, 0, 1)
        changed = (
            np.abs(message - block_inputs[:, stale + 1]).max(axis=0)
            > _CONVERGENCE_TOLERANCE
        )
        block_inputs[:, stale + 1] = message
        stale = stale[changed & (stale + 1 < n_blocks)] + 1
    return messages.reshape(-1, n_labels)[:length]


class Posterior:
    """The posterior distribution over label sequences, given emission and transition scores."""

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
    ) -> None:
        self._first = is_start
        self._moves = np.exp(transitions - transitions.max())
        self._evidence = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        is_end = np.roll(is_start, -1)
        self._forward = self._evidence * _compute_forward_messages(
            self._evidence, self._moves, is_start
        )
        self._backward = _compute_forward_messages(
            self._evidence[::-1], self._moves.T, is_end[::-1]
        )[::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self._forward * self._backward
        return joint / joint.sum(axis=1, keepdims=True)

    def transition_counts(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        positions = np.flatnonzero(~self._first)
        alpha = self._forward[positions - 1]
        beta = (self._evidence * self._backward)[positions]
        normalisers = ((alpha @ self._moves) * beta).sum(axis=1, keepdims=True)
        return self._moves * (alpha.T @ (beta / normalisers))
