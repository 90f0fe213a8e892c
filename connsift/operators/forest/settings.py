"""Random forest hyperparameters and the bootstrap sampling expressions derived from them."""

import math
from dataclasses import dataclass
from itertools import accumulate

from connsift.functions.expressions import array_of
from connsift.layout import SEED
from connsift.operators.forest.codes import BINS

# A row's draw count in a bag is Poisson(1) distributed. Entry k is P(draws <= k).
_POISSON_CDF = tuple(
    accumulate(math.exp(-1) / math.factorial(draws) for draws in range(9))
)
# Node i has children 2i and 2i + 1, and node IDs must fit in a bigint.
_MAX_SUPPORTED_DEPTH = 62


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for training a random forest.

    Tree ``t`` is trained on bootstrap bag ``t % bags``. Each bag shuffles a copy of about 63% of the rows,
    so using fewer bags than trees reduces shuffle volume. Each tree still samples its own features.

    ``max_rows`` caps the number of labelled training rows, which bounds task memory and model size.
    Larger inputs are reduced to that size by stratified sampling. A numeric feature with at most ``bins``
    distinct values can be split between any two of them; otherwise splits use ``bins - 1`` bin edges.
    """

    trees: int = 500
    bags: int = 32
    max_depth: int = 30
    min_leaf_rows: int = 5
    min_split_rows: int = 10
    seed: int = SEED
    max_rows: int = 500_000
    bins: int = BINS

    def __post_init__(self) -> None:
        if min(self.trees, self.bags, self.min_leaf_rows, self.max_rows) < 1:
            raise ValueError(
                "trees, bags, min_leaf_rows and max_rows must be at least 1"
            )
        if not 2 <= self.bins <= BINS:
            raise ValueError(f"bins must lie between 2 and {BINS}")
        if not 0 <= self.max_depth <= _MAX_SUPPORTED_DEPTH:
            raise ValueError(f"max_depth must lie between 0 and {_MAX_SUPPORTED_DEPTH}")

    @property
    def bag_count(self) -> int:
        """The number of bags used by at least one tree."""
        return min(self.bags, self.trees)

    @property
    def all_bags(self) -> str:
        """SQL for the array of bag indices."""
        return f"sequence(0, {self.bag_count - 1})"

    def draws(self, key: str, bag: str) -> str:
        """Return SQL for a row's draw count in a bag. It is hash-based, so it can be recomputed deterministically."""
        uniform_expr = self._chance(key, bag)
        branches = " ".join(
            f"WHEN {uniform_expr} < {threshold!r}D THEN {draws}L"
            for draws, threshold in enumerate(_POISSON_CDF)
        )
        return f"CASE {branches} ELSE {len(_POISSON_CDF)}L END"

    def omissions(self, key: str) -> str:
        """Return SQL for a row's out-of-bag mask: one boolean per bag, true where :meth:`draws` is 0."""
        return array_of(
            f"{self._chance(key, str(bag))} < {_POISSON_CDF[0]!r}D"
            for bag in range(self.bag_count)
        )

    def _chance(self, key: str, bag: str) -> str:
        return f"shiftrightunsigned(xxhash64({self.seed}, {bag}, {key}), 11) / {2**53}D"
