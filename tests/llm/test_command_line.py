from amberline.llm.__main__ import main
from amberline.sources.store import Store
from tests.llm.corpus import collect_sorted_by_id, folder, generate_text


def test_publishes_output_table_under_job_name(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    main(
        [
            "quality_verdicts",
            "--data-dir",
            folder(tmp_path, [generate_text(1, 60), "short"]),
            "--output-dir",
            output_dir,
        ],
        spark,
    )
    assert [
        row.kept
        for row in collect_sorted_by_id(
            Store(spark, output_dir).read("quality_verdicts")
        )
    ] == [True, False]
