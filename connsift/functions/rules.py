"""Predicates on connection records: validity filters and the four rule-based attack indicators."""

from typing import NamedTuple

from connsift.functions.expressions import finite

# Use plain comparisons to allow Parquet predicate pushdown. The upper bounds exclude infinity and
# NaN, which Spark treats as greater than any number.
VALID_PROTOCOL = "protocol_type IN ('tcp', 'udp')"
VALID_BYTES = "src_bytes > 0 AND src_bytes < double('inf') AND dst_bytes > 0 AND dst_bytes < double('inf')"
VALID_CONNECTION = f"{VALID_PROTOCOL} AND {VALID_BYTES}"


class Rule(NamedTuple):
    """A heuristic indicator for one attack class."""

    name: str
    target: str
    condition: str
    description: str


# Indicator rules and their thresholds. The descriptions are published alongside the prepared data.
RULES = (
    Rule(
        "high_traffic",
        "DoS",
        f"{finite('src_bytes')} > 1e6 OR {finite('dst_bytes')} > 1e6",
        "High traffic volume (src_bytes or dst_bytes > 1e6)",
    ),
    Rule(
        "port_scan",
        "Probe",
        f"{finite('srv_count')} > 50 AND {finite('same_srv_rate')} < 0.1D",
        "Port scanning behavior (srv_count > 50 and same_srv_rate < 0.1)",
    ),
    Rule(
        "short_connection",
        "DoS",
        f"{finite('duration')} < 1 AND {finite('dst_bytes')} > 1000",
        "Short connections with high data transfer (duration < 1s and dst_bytes > 1000)",
    ),
    Rule(
        "service_diversity",
        "Probe",
        "service IN ('http', 'ftp', 'smtp')",
        "Connection to common probe services (http, ftp, smtp)",
    ),
)
RULE_NAMES = tuple(rule.name for rule in RULES)
RULE_DESCRIPTIONS = {rule.name: rule.description for rule in RULES}
