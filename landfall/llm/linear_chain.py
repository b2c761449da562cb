"""Exact forward-backward inference for a linear-chain random field with binary tags (0 and 1).

The score of a tag sequence is the emission score of each token tagged 1, plus a transition score
for each adjacent pair tagged (1, 1). This is fully general if every chain is assumed to start and
end with tag 0, as the other three transition weights only shift the emission scores.

With binary tags a message is a scalar, the odds of tag 1, and each step of the recursion applies
the map `(a x + b) / (c x + d)`. These maps compose like matrices, so the messages of all chains are
computed by a parallel prefix scan, in linear work and without a loop over the tokens.
"""

import numpy as np

_MAX_LOG_ODDS = 30


def marginals(
    emission_scores: np.ndarray, transition_score: float, is_chain_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(tag[i] = 1) and P(tag[i - 1] = tag[i] = 1) for each token of concatenated chains."""
    if not len(emission_scores):
        return np.zeros(0), np.zeros(0)
    odds = np.exp(np.clip(emission_scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    # A transition potential of 1 makes adjacent tokens independent, which separates the chains.
    transition_in = np.where(is_chain_start, 1.0, np.exp(transition_score))
    transition_out = np.append(transition_in[1:], 1.0)
    forward = _messages(odds, transition_in)
    backward = _messages(odds[::-1], transition_out[::-1])[::-1]

    marginal_odds = forward * backward / odds
    prev_forward = np.where(is_chain_start, 0.0, np.roll(forward, 1))
    pair_weight = prev_forward * backward * transition_in
    return marginal_odds / (1 + marginal_odds), pair_weight / (
        1 + prev_forward + backward + pair_weight
    )


def _messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the odds of tag 1 at each token, given that token and all preceding ones."""
    return _prefix_scan(odds * transitions, odds, np.ones(len(odds)))


def _prefix_scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Apply the maps `(a x + b) / (c x + 1)` in order from x = 0, returning each step's result."""
    if len(a) == 1:
        return b
    left = slice(0, len(a) - 1, 2)
    right = slice(1, None, 2)
    remaining = slice(2, None, 2)
    scale = 1 / (c[right] * b[left] + 1)
    results = np.empty(len(a))
    results[0] = b[0]
    results[right] = _prefix_scan(
        (a[right] * a[left] + b[right] * c[left]) * scale,
        (a[right] * b[left] + b[right]) * scale,
        (c[right] * a[left] + c[left]) * scale,
    )
    previous = results[1:-1:2]
    results[remaining] = (a[remaining] * previous + b[remaining]) / (
        c[remaining] * previous + 1
    )
    return results
