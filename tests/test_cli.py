from pathlib import Path

import pytest

from amberline.catalog import JOBS
from amberline.cli import main
from amberline.sources.store import Store
from tests.building import event, write_tables


def test_parses_typed_options_and_publishes_report_under_job_name(
    spark, tmp_path, capsys
):
    data_dir = write_tables(
        tmp_path / "data", fact_events_raw=[event("E1"), event("E2", "2025-06-01")]
    )
    output_args = ["--output-dir", str(tmp_path / "out")]
    for cutoff in ("2025-12-31", "2025-03-31"):
        assert (
            main(
                [
                    "dq_raw_vs_clean",
                    "--data-dir",
                    data_dir,
                    "--cutoff",
                    cutoff,
                    *output_args,
                ],
                spark,
            )
            == 0
        )
    store = Store(spark, output_args[1])
    assert store.read("dq_raw_vs_clean").first().clean_count == 1
    assert store.paths("dq_raw_vs_clean")[0] in capsys.readouterr().out

    assert main(["superseded", *output_args], spark) == 0
    assert capsys.readouterr().out.split() == store.superseded() != []


def test_missing_input_table_exits_with_error_message(spark, tmp_path, capsys):
    assert main(["dq_summary", "--data-dir", str(tmp_path)], spark) == 1
    assert "no table fact_events_raw" in capsys.readouterr().err


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []
