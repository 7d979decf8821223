"""Sample lattice paths without replacement using A* search on Gumbel-perturbed scores.

Adding Gumbel noise to every path's log-probability and taking the top k samples k paths without replacement.
The noise is sampled top-down: the key of a path set is the maximum perturbed score of its members. When a set is
split, one subset inherits that key and the others sample Gumbel keys truncated at it. See Maddison, Tarlow and Minka,
"A* Sampling" (2014), and Kool, van Hoof and Welling, "Stochastic Beams and Where to Find Them" (2019).

The lattice has the exact probability mass of every node's completions, so from a prefix the search would follow the
inherited key straight to the end of the text. That is ordinary ancestral sampling, so prefixes are completed from
paths presampled for the whole batch.
"""

import heapq
import math
from collections.abc import Sequence
from itertools import count
from random import Random
from typing import NamedTuple

import numpy as np

from holdfast.llm.piece_lattice import Lattice


class Sample(NamedTuple):
    """A sampled path's edges, log-probability and log inclusion probability."""

    edges: np.ndarray
    log_probability: float
    log_inclusion: float


class _PrefixPaths(NamedTuple):
    """The set of paths that start with the edges in ``prefix``."""

    prefix: np.ndarray
    log_mass: float


class _DeviationPaths(NamedTuple):
    """The set of paths that first deviate from a sampled path at a step in ``[start, stop)``.

    ``costs[i]`` is the negative log-probability of the first ``i`` steps of the sampled path.
    """

    taken: np.ndarray
    costs: np.ndarray
    start: int
    stop: int

    @property
    def share(self) -> float:
        """The probability of this set, conditional on following the sampled path up to ``start``."""
        return -math.expm1(self.costs[self.start] - self.costs[self.stop])

    @property
    def log_mass(self) -> float:
        return (
            math.log(share) - float(self.costs[self.start])
            if (share := self.share) > 0
            else -math.inf
        )


class PathSearch:
    """A* search for one text of a lattice, using a priority queue of disjoint path sets, highest key first."""

    def __init__(self, lattice: Lattice, row: int, seed: int):
        self._lattice = lattice
        self._random = Random(seed % 2**64).random
        self._tickets = count()
        self._start, self._stop = lattice.bounds[row : row + 2].tolist()
        self._agenda: list[tuple[float, int, _PrefixPaths | _DeviationPaths]] = []
        self._push(_PrefixPaths(np.zeros(0, np.int32), 0.0), self._gumbel(0.0))

    def best(self, presampled_paths: Sequence[np.ndarray]) -> list[Sample]:
        """Return ``len(presampled_paths)`` distinct paths by descending key, or all paths if the text has fewer."""
        samples = []
        while self._agenda and len(samples) < len(presampled_paths):
            negated_key, _, paths = heapq.heappop(self._agenda)
            if isinstance(paths, _DeviationPaths):
                self._split(paths, -negated_key)
                continue
            edges = self._descend(paths.prefix, presampled_paths[len(samples)])
            costs = np.concatenate(
                [[0.0], -self._lattice.log_probability.take(edges).cumsum()]
            )
            samples.append((edges, 0.0 - float(costs[-1])))
            self._push_below(
                _DeviationPaths(edges, costs, len(paths.prefix), len(edges)),
                -negated_key,
            )
        threshold = -self._agenda[0][0] if self._agenda else -math.inf
        return [
            Sample(edges, score, _log_inclusion(score - threshold))
            for edges, score in samples
        ]

    def _descend(self, prefix: np.ndarray, presampled_path: np.ndarray) -> np.ndarray:
        """Extend the prefix with random edges until it reaches the presampled path, then follow that path."""
        lattice, edges = self._lattice, prefix.tolist()
        position = self._start + int(lattice.length.take(prefix).sum())
        while position < self._stop and presampled_path[position] < 0:
            edges.append(lattice.step(lattice.target[edges[-1]], self._random()))
            position += int(lattice.length[edges[-1]])
        suffix = presampled_path[position : self._stop]
        return np.concatenate([np.array(edges, np.int32), suffix.compress(suffix >= 0)])

    def _split(self, paths: _DeviationPaths, key: float) -> None:
        """Sample the step and edge where the best path deviates, split the set there and enqueue the subsets."""
        lattice, (edges, costs, start, stop) = self._lattice, paths
        cost = min(
            costs[start] - math.log1p(-self._random() * paths.share),
            math.nextafter(costs[stop], 0),
        )
        step = int(costs.searchsorted(cost, "right")) - 1
        node = lattice.source[edges[step]]
        branches = [
            _PrefixPaths(
                np.concatenate([edges[:step], [edge]]),
                float(lattice.log_probability[edge] - costs[step]),
            )
            for edge in range(lattice.first[node], lattice.first[node + 1])
            if edge != edges[step]
        ]
        best_branch = max(branches, key=lambda branch: self._gumbel(branch.log_mass))
        self._push(best_branch, key)
        for subset in (
            *branches,
            _DeviationPaths(edges, costs, start, step),
            _DeviationPaths(edges, costs, step + 1, stop),
        ):
            if subset is not best_branch:
                self._push_below(subset, key)

    def _gumbel(self, location: float) -> float:
        return location - math.log(-math.log(self._random() or 0.5))

    def _push_below(
        self, paths: _PrefixPaths | _DeviationPaths, upper_bound: float
    ) -> None:
        if (log_mass := paths.log_mass) > -math.inf:
            raw_key = self._gumbel(log_mass)
            self._push(
                paths,
                min(raw_key, upper_bound)
                - math.log1p(math.exp(-abs(raw_key - upper_bound))),
            )

    def _push(self, paths: _PrefixPaths | _DeviationPaths, key: float) -> None:
        heapq.heappush(self._agenda, (-key, next(self._tickets), paths))


def _log_inclusion(margin: float) -> float:
    """Return the log-probability that a Gumbel variable exceeds a threshold ``margin`` below its location."""
    if margin < -30:
        return margin
    return math.log(-math.expm1(-math.exp(min(margin, 30))))
