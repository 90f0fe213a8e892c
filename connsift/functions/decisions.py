"""SQL expressions that convert class probabilities into a predicted class."""

from collections.abc import Mapping
from dataclasses import dataclass

from connsift.functions.expressions import number, text
from connsift.layout import PROBABILITY_COLUMNS


def top_class(scores: Mapping[str, str] = PROBABILITY_COLUMNS) -> str:
    """Return the class with the highest score. Ties go to the first class in ``scores``."""
    max_score = f"greatest({', '.join(scores.values())})"
    branches = " ".join(
        f"WHEN {score} THEN {text(name)}" for name, score in scores.items()
    )
    return f"CASE {max_score} {branches} END"


def predicted_class(dos_condition: str, probe_condition: str, fallback: str) -> str:
    """Predict DoS or Probe if its threshold is met, checking DoS first; otherwise use ``fallback``."""
    return f"CASE WHEN {dos_condition} THEN 'DoS' WHEN {probe_condition} THEN 'Probe' ELSE {fallback} END"


@dataclass(frozen=True)
class Thresholds:
    """Probability thresholds at which DoS or Probe overrides the most probable class. DoS takes precedence."""

    dos: float = 0.3
    probe: float = 0.3

    @property
    def dos_reached(self) -> str:
        return f"p_dos >= {number(self.dos)}"

    @property
    def probe_reached(self) -> str:
        return f"p_probe >= {number(self.probe)}"


def floor_percent(probability: str) -> str:
    """Return the largest integer ``k`` such that ``probability >= k / 100`` in double precision.

    ``floor(100 * p)`` is off by one for values such as 0.29, so this rounds to the nearest percent
    and corrects the result using the same comparison as the decision thresholds.
    """
    rounded = f"int(rint({probability} * 100))"
    return f"{rounded} - int({probability} < {rounded} / 100D)"
