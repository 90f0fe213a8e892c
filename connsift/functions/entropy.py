"""SQL expressions that compute entropy from class counts."""

from collections.abc import Sequence

from connsift.functions.expressions import number, ratio

# Added to each probability before taking its log, so a pure set has an entropy of about -1.4e-10.
LOG_OFFSET = 1e-10
# Gains and shifts below this magnitude are floating-point noise and are reported as 0.
NOISE_FLOOR = 1e-9
# Scores are compared at this many decimal places so that summation order cannot affect the ranking.
RANK_DECIMALS = 9


def self_information(probability: str) -> str:
    """Return the self-information, in bits, of a class with the given probability."""
    return f"(-log2({probability} + {number(LOG_OFFSET)}))"


def weighted_entropy(counts: Sequence[str], total: str) -> str:
    """Return a group's entropy times its row count. Unlike entropy, this is additive across groups."""
    terms = (
        f"({count}) * {self_information(f'try_divide({count}, {total})')}"
        for count in counts
    )
    return f"coalesce({' + '.join(terms)}, 0D)"


def entropy(counts: Sequence[str], total: str) -> str:
    """Return the entropy, in bits, of ``total`` rows with the given class counts, or 0 if there are no rows."""
    return ratio(weighted_entropy(counts, total), total)


def gain(before: str, after: str) -> str:
    """Return the information gain (the reduction in entropy), clamped at 0."""
    return f"IF({before} - {after} < {number(NOISE_FLOOR)}, 0D, {before} - {after})"


def zero_if_negligible(expression: str) -> str:
    """Replace values whose magnitude is below ``NOISE_FLOOR`` with exactly 0."""
    return f"IF(abs({expression}) < {number(NOISE_FLOOR)}, 0D, {expression})"
