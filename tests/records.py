"""Connection records for tests. All records, including the corrupted ones, are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from connsift.layout import (
    FEATURES,
    NUMERIC_FEATURES,
    PROBABILITY_COLUMNS,
    RECORD_FIELDS,
)
from connsift.queries.inputs_sql import LEGACY_MISSING_FEATURES

LABEL_TO_CLASS = {
    "normal.": "normal",
    "smurf.": "DoS",
    "satan.": "Probe",
    "spy.": "R2L",
    "perl.": "U2R",
}
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "http ",
        "HTTP",
        "a.b",
        "a,b",
        'say "hi"',
        '"',
        "\\",
        "\\N",
        "nan",
        "null",
        "#x",
        "`",
    ),
    *(
        "two\nlines",
        "cr\rlf\r\n",
        "\ttab",
        "tél",
        "tél",
        "～",
        "\U0001f600",
        "x" * 300,
    ),
]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    -1.0,
    0.1,
    1.0,
    50.0,
    1000.0,
    1e6,
    6e9,
]

_TYPES = {
    **dict.fromkeys(("conn_id", "score_id", "line_id"), pa.int64()),
    **dict.fromkeys(("seen_at", "labelled_at"), pa.timestamp("us", "UTC")),
    **dict.fromkeys((*NUMERIC_FEATURES, *PROBABILITY_COLUMNS.values()), pa.float64()),
}


def connection(conn_id: int = 1, **overrides) -> dict:
    """Build a valid connection record labelled as normal, then apply ``overrides``."""
    defaults = {
        "protocol_type": "tcp",
        "service": "http",
        "flag": "SF",
        "src_bytes": 200.0,
        "dst_bytes": 300.0,
    }
    return {
        "conn_id": conn_id,
        **dict.fromkeys(FEATURES, 0.0),
        **defaults,
        "label": "normal.",
        **overrides,
    }


def line(**overrides) -> str:
    """Build a connection record and serialize it as an unquoted CSV line."""
    record = connection(**overrides)
    return ",".join(
        "" if record[name] is None else str(record[name]) for name in RECORD_FIELDS
    )


def make_timestamp(minutes: float | None) -> datetime | None:
    return (
        None
        if minutes is None
        else datetime(2024, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)
    )


def create_arrow_table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema((name, _TYPES.get(name, pa.string())) for name in rows[0])
    )


def create_dataframe(spark, rows: list[dict]):
    return spark.createDataFrame(create_arrow_table(rows))


def generate_connections(num_records: int, seed: int, dirt: float = 0.0) -> list[dict]:
    """Generate connection records with a few class-dependent features.

    ``dirt`` is the probability of replacing each eligible field with an edge-case value.
    """
    rng = random.Random(seed)
    records = []
    for index in range(num_records):
        label = rng.choices(list(LABEL_TO_CLASS), [10, 4, 3, 2, 1])[0]
        record = connection(
            10**12 + 7 * index,
            label=label,
            service=(
                "shell"
                if label == "spy."
                else rng.choice(["http", "http", "smtp", "dns"])
            ),
            src_bytes=float(rng.randint(1, 5000)),
            dst_bytes=float(rng.randint(1, 2000)),
            count=float(
                rng.randint(200, 511) if label == "smurf." else rng.randint(1, 150)
            ),
            srv_count=float(rng.randint(1, 100)),
            same_srv_rate=(
                rng.randint(0, 20) if label == "satan." else rng.randint(40, 100)
            )
            / 100,
            root_shell=float(label == "perl."),
        )
        for name in (
            "duration",
            "src_bytes",
            "dst_bytes",
            "count",
            "srv_count",
            "same_srv_rate",
        ):
            if rng.random() < dirt:
                record[name] = rng.choice(EDGE_CASE_NUMBERS)
        for name in ("protocol_type", "service", "flag", "label"):
            if rng.random() < dirt:
                record[name] = rng.choice(EDGE_CASE_TEXTS)
        records.append(record)
    return records


def write_edge_case_tables(output_dir: Path) -> None:
    """Write Parquet tables with edge-case values, ties and duplicates (a third of ``connections``)."""
    rng = random.Random(3)
    training_records = [
        {**record, "hot": None, "land": 0.1}
        for record in generate_connections(90, 1, dirt=0.08)
    ]
    connection_records = [
        *(
            {**record, "urgent": math.nan}
            for record in generate_connections(160, 2, dirt=0.12)
        ),
        *(connection(-index, urgent=None, hot=2.0) for index in range(90)),
        *(
            connection(index, urgent=None, service=service)
            for index, service in enumerate(EDGE_CASE_TEXTS, start=1)
        ),
    ]
    rng.shuffle(connection_records)
    legacy_records = [
        {
            **{
                name: record[name]
                for name in sorted(record)
                if name not in LEGACY_MISSING_FEATURES
            },
            "remark": "old",
        }
        for record in generate_connections(30, 4, dirt=0.1)
    ]
    minute_offsets = [None, -0.001, 0, 59.999, 60, 60, 600]
    feed = [
        {
            "conn_id": record["conn_id"],
            "seen_at": make_timestamp(rng.choice(minute_offsets)),
            **{f: record[f] for f in FEATURES},
        }
        for record in generate_connections(40, 5, dirt=0.1)
    ]
    labels = [*LABEL_TO_CLASS, None, "", "new_attack."]
    feed_labels = [
        {
            "conn_id": 10**12 + 7 * rng.randint(5, 45),
            "labelled_at": make_timestamp(rng.choice(minute_offsets)),
            "label": label,
        }
        for label in rng.choices(labels, k=90)
    ]
    probabilities = [0, 0.15, 0.29, 0.3, 0.35, 0.57, 1]
    scores = [
        {
            "score_id": score_id,
            "seen_at": make_timestamp(rng.choice(minute_offsets)),
            "service": rng.choice(EDGE_CASE_TEXTS[:5]),
            "label": rng.choice([label for label in labels if label != "perl."]),
            **{
                name: rng.choice(probabilities) for name in PROBABILITY_COLUMNS.values()
            },
        }
        for score_id in range(150)
    ]
    numeric_strings = [
        "",
        "NaN",
        "-3",
        ".25",
        "7.",
        "+1.5E6",
        "1e-400",
        "9" * 40,
        "1e999",
        " 1",
        "1d",
        "inf",
        "٣",
    ]
    raw_lines = [
        *(
            line(src_bytes=value, label=rng.choice(labels))
            for value in numeric_strings * 2
        ),
        *(line(service=service) for service in ("", "NaN", '"quoted', " http")),
        *(
            "",
            ",",
            ",".join(RECORD_FIELDS),
            line() + ",",
            line()[:50],
            line() * 2,
            line(hot="1 "),
        ),
    ]
    file_names = ["fit_a.csv", "fit b+c.gz", "full%20d", "full_e.gz"]
    tables = {
        "training_connections": training_records,
        "connections": connection_records,
        "legacy_connections": legacy_records,
        "connection_feed": feed + feed[:7] + [feed[9]] * 20,
        "feed_labels": feed_labels + feed_labels[:10],
        "score_log": scores,
        "connection_lines": [
            {
                "line_id": line_id,
                "file_name": rng.choice(file_names),
                "raw_line": raw_line,
            }
            for line_id, raw_line in enumerate(raw_lines)
        ],
        "attack_classes": [
            {"label": label, "attack": attack}
            for label, attack in LABEL_TO_CLASS.items()
        ],
    }
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(rows), output_dir / f"{name}.parquet")
