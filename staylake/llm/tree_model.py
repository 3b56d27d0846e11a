"""A tree-structured conditional random field (CRF) with binary node states.

Each node has a table of log-potentials over its parent's state and its own, linear in the node's
features. On a tree, one upward and one downward sum-product pass give exact marginals (Pearl,
1988). Message passing is vectorized over all nodes at the same depth, across any number of trees.
"""

import numpy as np

from staylake.llm.arrays import runs


class Trees:
    """The topology of a forest. Roots have parent -1, a virtual node fixed in state 1."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        order = np.argsort(depths, kind="stable")
        self.parents = parents
        self.roots, *self.levels = np.split(order, runs(depths[order])[0][1:])

    def summed_upward(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node's subtree, including the node itself."""
        totals = values.astype(np.float64)
        for nodes in reversed(self.levels):
            np.add.at(totals, self.parents[nodes], totals[nodes])
        return totals

    def inherited(self, flags: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are flagged or have a flagged ancestor."""
        flags = flags.copy()
        for nodes in self.levels:
            flags[nodes] |= flags[self.parents[nodes]]
        return flags

    def pair_marginals(self, log_potentials: np.ndarray) -> np.ndarray:
        """Compute pairwise marginal probabilities, indexed by ``[node, parent_state, state]``."""
        incoming, outgoing = np.zeros((2, len(log_potentials), 2))
        for nodes in [*reversed(self.levels), self.roots]:
            scores = log_potentials[nodes] + incoming[nodes, None, :]
            outgoing[nodes] = np.logaddexp(scores[:, :, 0], scores[:, :, 1])
            if nodes is not self.roots:
                for state in (0, 1):
                    np.add.at(
                        incoming[:, state], self.parents[nodes], outgoing[nodes, state]
                    )
        # The downward message is the parent's belief divided by the child's upward message.
        marginals = np.exp(log_potentials + incoming[:, None, :] - outgoing[:, :, None])
        marginals[self.roots, 0] = 0
        for nodes in self.levels:
            parent_marginals = marginals[self.parents[nodes]]
            marginals[nodes] *= (parent_marginals[:, 0] + parent_marginals[:, 1])[
                :, :, None
            ]
        return marginals


def compute_marginals(
    trees: Trees, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each node's marginal probability of being in state 1."""
    return trees.pair_marginals((features @ weights).reshape(-1, 2, 2))[:, :, 1].sum(
        axis=1
    )


def fit_weights(
    trees: Trees,
    features: np.ndarray,
    labels: np.ndarray,
    num_steps: int = 200,
    l2_penalty: float = 0.1,
) -> np.ndarray:
    """Fit weights by maximizing the L2-regularized log-likelihood with Adam (Kingma and Ba, 2015).

    The log-likelihood gradient is the difference between the observed and expected feature totals.
    """
    parent_labels = np.where(trees.parents < 0, 1, labels[trees.parents])
    observed = features.T @ np.eye(4)[2 * parent_labels + labels]
    weights, first_moment, second_moment = np.zeros((3, features.shape[1], 4))
    for step in range(1, num_steps + 1):
        marginals = trees.pair_marginals((features @ weights).reshape(-1, 2, 2))
        gradient = (
            observed - features.T @ marginals.reshape(-1, 4) - l2_penalty * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        learning_rate = 0.3 * (1 - step / (num_steps + 1))
        weights += (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
    return weights
