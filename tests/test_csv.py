"""Tests for reading and writing CSV files. The corrupt records are synthetic."""

import os
import random
import re
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from amberline.plans.loading import jobs
from amberline.plans.scoring.jobs import risk_score
from amberline.schemas import EVENTS, INBOX_LINES, STAR_SCHEMA, TEAMS, VOLUME, TableSpec
from amberline.session import settings
from amberline.sources.csv_files import parse_csv, read_csv, write_csv
from amberline.sources.csv_lines import parse_lines, read_lines
from amberline.sources.csv_records import read_csv_records
from amberline.sources.store import Store
from amberline.sources.tables import InvalidInput, TableReader
from tests.awkward import generate_edge_case_tables
from tests.building import (
    to_csv_line,
    event,
    make_df,
    volume,
    write_csv_file,
    write_tables,
)
from tests.comparing import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    'a"b',
    "a,b",
    "\\",
    '\\"',
    "\\N",
    "#",
    "\r",
    "a\r\nb",
    "a\nb",
    "\0",
]


def parse_texts(spark, layout: str, texts: list[str]):
    lines = [
        {
            "line_id": n,
            "file_name": "f",
            "layout": layout,
            "line_no": n,
            "line_text": text,
        }
        for n, text in enumerate(["header", *texts], start=1)
    ]
    return parse_lines(make_df(spark, INBOX_LINES, lines), layout)


def write_star_schema(csv_dir: Path, **rows_by_table: list) -> str:
    for spec in STAR_SCHEMA:
        write_csv_file(
            csv_dir / f"{spec.name}.csv", spec, rows_by_table.get(spec.name, [])
        )
    return str(csv_dir)


def test_csv_round_trip_is_lossless(spark, tmp_path, as_if_large):
    columns = {
        "a": "string",
        "x": "double",
        "m": "decimal(18,2)",
        "t": "timestamp",
        "z": "string",
    }
    rows = [
        {"a": text, "z": text}
        for text in [*EDGE_CASE_TEXTS, "﻿\U0001f30b", "long " * 9_000]
    ]
    rows += [{"x": x} for x in (0.1 + 0.2, 1e-300, -1e300, float("inf"), float("nan"))]
    rows += [
        {
            "m": "-9999999999999999.99",
            "t": datetime(2025, 10, 26, 0, 30, 0, 123456, UTC),
        }
    ]
    source_df = make_df(spark, TableSpec("t", columns), rows)
    write_csv(source_df, str(tmp_path / "t"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "t"), columns).collect(), source_df.collect()
    )


def test_reads_bom_crlf_and_naive_timestamps(spark, tmp_path, as_if_large):
    (tmp_path / "t.csv").write_bytes(
        '﻿A,B\r\n1970-01-01 00:00:07,""\r\n,x\r\n'.encode()
    )
    df = read_csv(spark, str(tmp_path / "t.csv"), {"t": "timestamp", "s": "string"})
    assert_same_rows(
        df.selectExpr("unix_seconds(t)", "s").collect(), [(7, ""), (None, "x")]
    )


def test_reads_quoted_fields_spanning_file_splits(spark, tmp_path):
    notes = ['opens "here"\n\nlooks,like,a,record\n""\r\nand ends', "\n", "plain"]
    events = [
        event(f"E{n}", root_cause=notes[n % 3], source_system=notes[n % 2])
        for n in range(300)
    ]
    write_csv_file(tmp_path / "events.csv", EVENTS, events)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_csv(spark, str(tmp_path / "events.csv"), EVENTS.columns)
    assert_same_rows(df.collect(), make_df(spark, EVENTS, events).collect())


def reference_csv_records(text: str, num_fields: int) -> list[tuple[int, str]]:
    field_pattern = r'(?:"(?:[^"]|"")*+"|[^,"\n]*)'
    record_pattern = re.compile(",".join([field_pattern] * num_fields) + "\r?")
    lines, records, start = text.removesuffix("\n").split("\n"), [], 0
    while start < len(lines):
        ends = range(start + 1, len(lines) + 1)
        end = next(
            (
                end
                for end in ends
                if record_pattern.fullmatch("\n".join(lines[start:end]))
            ),
            start + 1,
        )
        records.append((start + 1, "\n".join(lines[start:end]).removesuffix("\r")))
        start = end
    return records[1:]


@pytest.mark.parametrize("block_bytes", [40, 1_000_000])
def test_randomly_quoted_records_match_reference_for_any_split_size(
    spark, tmp_path, block_bytes
):
    fragments = [
        'a,"\n',
        '",b\n',
        '"\n',
        'x","y\n',
        "a,b\n",
        'é,"q""\r\n',
        "\n",
        'z"\r\n',
        "no quote\n" * 9,
    ]
    texts = {
        f"{n}.csv": "A,B\n" + "".join(random.Random(n).choices(fragments, k=70))
        for n in range(4)
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(block_bytes),
        "spark.sql.files.maxPartitionNum": "4",
    }
    with settings(spark, split_conf):
        actual = [
            (Path(name).name, *rest)
            for name, *rest in read_csv_records(spark, str(tmp_path), 2).collect()
        ]
    assert sorted(actual) == [
        (name, *row)
        for name, text in texts.items()
        for row in reference_csv_records(text, 2)
    ]


def test_only_records_spanning_file_splits_are_shuffled(
    spark, tmp_path, as_if_large, capsys
):
    write_csv_file(tmp_path / "volume.csv", VOLUME, [volume()])
    parse_csv(spark, str(tmp_path), VOLUME.columns).explain()
    _, below_exchange = capsys.readouterr().out.split("Exchange")
    assert "NOT is_whole" in below_exchange.partition("FileScan")[0]


def test_load_preserves_quoted_crlf_and_large_multiline_fields(spark, tmp_path):
    notes = ["x\r\ny", "line\n" * 150_000]
    csv_dir = write_star_schema(tmp_path / "csv")
    output_dir = str(tmp_path / "out")
    lines = [
        "header",
        *(
            to_csv_line(EVENTS, event(f"E{n}", root_cause=note))
            for n, note in enumerate(notes)
        ),
    ]
    Path(csv_dir, f"{EVENTS.name}.csv").write_bytes("\r\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200k"}):
        jobs.load_star_schema(spark, csv_dir, output_dir)
    assert [
        row.root_cause
        for row in sorted(TableReader(spark, output_dir).read(EVENTS).collect())
    ] == notes


def test_malformed_lines_are_rejected_with_reason(spark):
    expected_errors = {
        "": "wrong number of fields",
        "2025-01-01,L,R,T,P,1": "wrong number of fields",
        "2025-01-01,L,R,T,P,1,2,": "wrong number of fields",
        '2025-01-01,L"x,R,T,P,1,2': "misplaced quote",
        '2025-01-01,"L"x,R,T,P,1,2': "misplaced quote",
        '2025-01-01,"L,R,T,P,1,2': "misplaced quote",
        "2025-02-29,L,R,T,P,1,2": "invalid date",
        "2025-1-1,L,R,T,P,1,2": "invalid date",
        '"",L,R,T,P,1,2': "invalid date",
        "2025-01-01,L,R,T,P,2147483648,2": "invalid transactions_count",
        "2025-01-01,L,R,T,P,+1,2": "invalid transactions_count",
        "2025-01-01,L,R,T,P,1,2 ": "invalid clients_count",
    }
    parsed = parse_texts(spark, "volume", list(expected_errors))
    assert {
        row.line_text: row.fault for row in parsed.rejected.collect()
    } == expected_errors
    assert parsed.records.isEmpty()


def test_valid_lines_preserve_string_values(spark):
    parsed = parse_texts(
        spark,
        "volume",
        [",,,,,,", '"2024-02-29", a\\,"","x,""y""",P,"-007",-2147483648'],
    )
    assert sorted(parsed.records.collect()) == [
        (2, *[None] * 7),
        (3, date(2024, 2, 29), " a\\", "", 'x,"y"', "P", -7, -(2**31)),
    ]


def test_parses_long_field_with_escaped_quotes(spark):
    note = 'say "this", ' * 50_000
    line = to_csv_line(EVENTS, event("E1", root_cause=note, amount_chf="-1.5"))
    (record,) = parse_texts(spark, "events", [line]).records.collect()
    assert (record.root_cause == note, record.amount_chf) == (True, Decimal("-1.50"))


def test_line_ids_follow_arrival_order_across_file_splits(spark, tmp_path):
    for mtime, name in enumerate(["volume_b.csv", "events_a.csv"], start=1):
        (tmp_path / name).write_text("".join(f"{name} {n}\n" for n in range(1, 301)))
        os.utime(tmp_path / name, (mtime, mtime))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = sorted(read_lines(spark, str(tmp_path)).collect())
    assert [line.line_id for line in lines] == list(range(1, 601))
    assert [line.layout for line in lines] == ["volume"] * 300 + ["events"] * 300
    assert all(
        line.line_text == f"{Path(line.file_name).name} {line.line_no}"
        for line in lines
    )


def test_csv_folder_to_kri_uses_latest_record_per_event_id(spark, tmp_path, empty_dir):
    events = [event("E1"), event("E2"), "cut,off", event("E2", product=None)]
    write_csv_file(tmp_path / "in/events_1.csv", EVENTS, events)
    write_csv_file(tmp_path / "in/volume_1.csv", VOLUME, [volume(), volume()])
    (kris,) = jobs.csv_folder_to_kri(
        spark, empty_dir, str(tmp_path / "out"), str(tmp_path / "in")
    ).collect()
    assert kris.kri_01_incident_rate_per_1k_txn == 0.5
    (rejected,) = Store(spark, str(tmp_path / "out")).read("rejected_lines").collect()
    assert (Path(rejected.file_name).name, rejected.line_no) == ("events_1.csv", 4)


def test_file_loads_are_atomic_and_idempotent(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", fact_events_raw=[event("stored")])
    inbox = tmp_path / "in"
    output_dir = str(tmp_path / "out")

    def run_load() -> tuple[set, list, int]:
        statuses = jobs.csv_load_all_or_nothing(
            spark, data_dir, output_dir, str(inbox)
        ).collect()
        reader = TableReader(spark, output_dir)
        ids = sorted(row.event_id for row in reader.read(EVENTS).collect())
        return (
            {Path(s.file_name).stem for s in statuses if s.loaded},
            ids,
            reader.read(VOLUME).count(),
        )

    write_csv_file(inbox / "events_good.csv", EVENTS, [event("A")])
    write_csv_file(inbox / "events_clash.csv", EVENTS, [event("B"), event("stored")])
    write_csv_file(inbox / "volume_good.csv", VOLUME, [volume(), volume()])
    write_csv_file(inbox / "volume_torn.csv", VOLUME, [volume(), "2025-01"])
    assert run_load() == ({"events_good", "volume_good"}, ["A", "stored"], 2)

    write_csv_file(inbox / "volume_torn.csv", VOLUME, [volume()])
    write_csv_file(inbox / "events_again.csv", EVENTS, [event("A")])
    assert run_load() == (
        {"events_good", "volume_good", "volume_torn"},
        ["A", "stored"],
        3,
    )


def test_loaded_tables_match_source_and_feed_downstream_jobs(
    spark, tmp_path, awkward_dir
):
    csv_dir = write_star_schema(tmp_path / "csv", **generate_edge_case_tables(seed=1))
    output_dir = str(tmp_path / "out")
    profile = {
        row[:2]: row[2:]
        for row in jobs.load_star_schema(spark, csv_dir, output_dir).collect()
    }
    assert profile["dim_product", "product"] == (3, 0, 3, len("Loans" + "Épargne"))
    for spec in STAR_SCHEMA:
        assert_same_rows(
            *(
                TableReader(spark, path).read(spec).collect()
                for path in (output_dir, awkward_dir)
            )
        )
    assert_same_rows(
        risk_score(spark, output_dir).collect(),
        risk_score(spark, awkward_dir).collect(),
    )


def test_date_range_read_prunes_loaded_and_appended_partitions(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    initial_events = [
        event("January"),
        event("early March", "2025-03-01"),
        event("mid-March", "2025-03-15"),
    ]
    jobs.load_star_schema(
        spark,
        write_star_schema(tmp_path / "csv", fact_events_raw=initial_events),
        output_dir,
    )
    write_csv_file(
        tmp_path / "in/events_1.csv",
        EVENTS,
        [event("April", "2025-04-01"), event("late")],
    )
    jobs.csv_load_all_or_nothing(spark, output_dir, output_dir, str(tmp_path / "in"))
    january_files = list(Path(output_dir).rglob("_month=2025-01-01/*.parquet"))
    assert len(january_files) == 2
    for file in january_files:
        file.write_text("spoilt by the test")
    rows = (
        TableReader(spark, output_dir)
        .read_between(EVENTS, date(2025, 3, 2), date(2025, 4, 1))
        .collect()
    )
    assert {row.event_id for row in rows} == {"mid-March", "April"}


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ({EVENTS.name: [event("E1"), event("E1")]}, "'E1' twice"),
        ({EVENTS.name: [event(None)]}, "null key"),
        ({TEAMS.name: [{"team": "A"}, {"team": None}]}, "null key"),
        ({VOLUME.name: ["2025-01-01,too,few"]}, "malformed record"),
        (
            {VOLUME.name: [volume(), '2025-01-01,Har"bour,R,T,P,1,2']},
            'line 3: .*Har"bour',
        ),
        ({VOLUME.name: [volume(), "", volume()]}, "malformed record.*line 3"),
        (
            {
                EVENTS.name: [
                    to_csv_line(EVENTS, event("E1")) + '"cut',
                    event("E2"),
                    event("E3"),
                ]
            },
            "line 2",
        ),
        ({EVENTS.name: [event("E1", amount_chf="0.125")]}, "malformed record"),
    ],
)
def test_invalid_load_raises_and_leaves_tables_unchanged(
    spark, tmp_path, rows, message
):
    output_dir = str(tmp_path / "out")
    Store(spark, output_dir).publish(
        TEAMS.name, make_df(spark, TEAMS, [{"team": "Earlier"}])
    )
    with pytest.raises(InvalidInput, match=message):
        jobs.load_star_schema(
            spark, write_star_schema(tmp_path / "csv", **rows), output_dir
        )
    assert Store(spark, output_dir).names == [TEAMS.name]
    assert TableReader(spark, output_dir).read(TEAMS).collect() == [("Earlier",)]


def test_export_writes_plain_csv_and_rejects_reused_directory(
    spark, tmp_path, awkward_dir
):
    output_dir = str(tmp_path / "out")
    jobs.csv_export(
        spark,
        write_tables(tmp_path / "data", fact_events_raw=[event("only")]),
        output_dir,
    )
    with pytest.raises(InvalidInput, match="new folder"):
        jobs.csv_export(spark, awkward_dir, output_dir)
    (file,) = Path(output_dir, "events_clean").rglob("*.csv")
    assert file.parent.name == "events_clean"
    assert file.read_text().splitlines() == [
        ",".join(EVENTS.columns),
        to_csv_line(EVENTS, event("only")),
    ]
