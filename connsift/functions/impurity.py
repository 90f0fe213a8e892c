"""SQL expressions for weighted Gini impurity."""

from collections.abc import Sequence

from connsift.functions.expressions import number


def weighted(counts: Sequence[str], weights: Sequence[float]) -> list[str]:
    """Multiply each class count in a node by that class's sample weight."""
    return [
        f"({count}) * {number(weight)}"
        for count, weight in zip(counts, weights, strict=True)
    ]


def gini_decrease(
    child: Sequence[str], node: Sequence[str], weights: Sequence[float]
) -> str:
    """Return the Gini impurity decrease of a split, scaled by the node's weight.

    ``child`` holds the class counts of either child, and ``node`` those of the node being split.
    """
    sibling = [f"{total} - {count}" for count, total in zip(child, node, strict=True)]
    left, right, parent = (
        _weighted_purity(weighted(counts, weights)) for counts in (child, sibling, node)
    )
    return f"({left} + {right} - {parent})"


def _weighted_purity(weighted_counts: Sequence[str]) -> str:
    """Return the node's weight multiplied by (1 - Gini impurity)."""
    sum_of_squares = " + ".join(f"({count}) * ({count})" for count in weighted_counts)
    return f"try_divide({sum_of_squares}, {' + '.join(weighted_counts)})"
