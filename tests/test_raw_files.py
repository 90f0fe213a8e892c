"""Tests for reading raw record files. The malformed lines used here are synthetic."""

import gzip

from connsift.layout import RECORD_FIELDS
from connsift.plans.ingest import (
    ingest_stage,
    read_ingested_records,
    read_quarantined_lines,
)
from connsift.sources.raw_files import (
    invalid_lines,
    parse_lines,
    read_lines,
    write_lines,
)
from connsift.sources.versions import VersionStore
from tests.records import create_dataframe, line


def make_raw_lines_df(spark, raw_lines):
    return create_dataframe(
        spark,
        [
            {"line_id": line_id, "raw_line": text}
            for line_id, text in enumerate(raw_lines)
        ],
    )


def test_invalid_lines_report_first_matching_reason(spark):
    expected = {
        "": ("blank", 1, None),
        " ": ("too_few_fields", 1, None),
        "x,tcp,http": ("too_few_fields", 3, None),
        line(duration="x") + ",": ("too_many_fields", 43, None),
        ",".join(RECORD_FIELDS): ("bad_number", 42, "duration"),
        line(hot="1 ", count="?"): ("bad_number", 42, "hot"),
        **{
            line(src_bytes=raw_value): ("bad_number", 42, "src_bytes")
            for raw_value in (
                "1d",
                "0x1",
                "Infinity",
                "nan",
                "1e999",
                "9" * 400,
                ".",
                "-",
                "1e",
                "1_0",
            )
        },
    }
    invalid_rows = invalid_lines(
        make_raw_lines_df(spark, [*expected, line()])
    ).collect()
    assert {
        row.raw_line: (row.reason, row.field_count, row.bad_field)
        for row in invalid_rows
    } == expected


def test_parses_numbers_and_missing_values(spark):
    expected = {
        "-3": -3.0,
        ".25": 0.25,
        "7.": 7.0,
        "+1.5E6": 1.5e6,
        "1e300": 1e300,
        "": None,
        "NaN": None,
    }
    raw_lines = [
        line(hot=raw_value, service=" NaN", flag=None) for raw_value in expected
    ]
    parsed = (
        parse_lines(make_raw_lines_df(spark, raw_lines)).orderBy("line_id").collect()
    )
    assert [row.hot for row in parsed] == list(expected.values())
    assert {(row.valid, row.service, row.flag) for row in parsed} == {
        (True, " NaN", None)
    }


def test_ingest_of_plain_and_gzip_files_is_idempotent(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/day 1+2").write_text(
        "\n".join([line(), "", line(), line(protocol_type="icmp")])
    )
    (tmp_path / "raw/day3.gz").write_bytes(
        gzip.compress(f"{line(src_bytes=7)}\r\njunk\r\n".encode())
    )
    lines_df = read_lines(spark, str(tmp_path / "raw"))
    store = VersionStore(spark, str(tmp_path / "ingested"))

    for _ in range(2):
        version = store.publish(lambda output_dir: ingest_stage(lines_df, output_dir))
        records = read_ingested_records(spark, store.current().folder).collect()
        assert version.manifest == {"lines_read": 6, "invalid_lines": 2, "rows_kept": 3}
        assert sorted((row.file_name, row.src_bytes) for row in records) == [
            ("day 1+2", 200),
            ("day 1+2", 200),
            ("day3.gz", 7),
        ]
        assert len({row.conn_id for row in records}) == 3

    quarantine_df = read_quarantined_lines(spark, version.folder).select(
        "file_name", "raw_line", "reason"
    )
    assert sorted(quarantine_df.collect()) == [
        ("day 1+2", "", "blank"),
        ("day3.gz", "junk", "too_few_fields"),
    ]


def test_ingest_without_usable_lines_writes_empty_table(spark, tmp_path):
    (tmp_path / "pings").write_text(line(protocol_type="icmp"))
    counts = ingest_stage(
        read_lines(spark, str(tmp_path / "pings")), str(tmp_path / "out")
    )
    assert counts == {"lines_read": 1, "invalid_lines": 0, "rows_kept": 0}
    assert (
        read_ingested_records(spark, str(tmp_path / "out"))
        .select(*RECORD_FIELDS)
        .isEmpty()
    )


def test_ingest_of_empty_file_reports_zero_counts(spark, tmp_path):
    (tmp_path / "empty").touch()
    counts = ingest_stage(
        read_lines(spark, str(tmp_path / "empty")), str(tmp_path / "out")
    )
    assert counts == {"lines_read": 0, "invalid_lines": 0, "rows_kept": 0}


def test_write_lines_compresses_by_file_extension_and_round_trips(spark, tmp_path):
    rows = [
        {"file_name": name, "raw_line": text}
        for name in ("a.gz", "b=1")
        for text in ("", "x", "x")
    ]
    write_lines(create_dataframe(spark, rows), str(tmp_path))
    assert {part.suffix for part in tmp_path.glob("**/file_name=a.gz/part-*")} == {
        ".gz"
    }
    assert sorted(map(tuple, read_lines(spark, str(tmp_path)).collect())) == [
        tuple(r.values()) for r in rows
    ]
