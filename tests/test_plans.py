"""Tests for export, analysis, end-to-end pipelines and the CLI."""

import gzip
from pathlib import Path

import pyarrow.parquet
import pytest

from stageflow import Store, cli, open_tables
from stageflow.plans import dashboard
from stageflow.schema import ANALYSIS_TABLES, SPECS
from stageflow.sources import files
from tests.support.compare import (
    assert_schema_and_unique_key,
    assert_same_rows,
    read_library_sql,
    collect_records,
)
from tests.support.one_at_a_time import ReferenceDatabase


def run_cli(spark, *args) -> int:
    return cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def test_interrupted_export_is_detected_and_rerun_succeeds(
    spark, tmp_path, monkeypatch
):
    def export(num_rows: int) -> None:
        Store(spark, str(tmp_path)).publish_in_place(
            {"a": spark.range(num_rows), "b": spark.range(num_rows)}
        )

    def fail_move_for_table_b(
        session, path: str, target: str, original_move=files.move
    ) -> None:
        if target == f"{tmp_path}/b.parquet":
            raise OSError("stopped on purpose")
        original_move(session, path, target)

    export(1)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped on purpose"
    ):
        patch.setattr(files, "move", fail_move_for_table_b)
        export(2)
    assert not (tmp_path / "_SUCCESS").exists()
    with pytest.raises(FileNotFoundError, match="unfinished"):
        open_tables(spark, str(tmp_path))
    export(3)
    assert (tmp_path / "_SUCCESS").exists()
    assert [
        len(pyarrow.parquet.read_table(tmp_path / f"{name}.parquet")) for name in "ab"
    ] == [3, 3]
    assert sorted(
        len(pyarrow.parquet.read_table(path))
        for path in tmp_path.glob("_superseded/*/a.parquet")
    ) == [1, 2]


def test_export_does_not_overwrite_tables_it_did_not_write(spark, made, capsys):
    folder = made(judge=[{"id": 1}]).folder
    assert run_cli(spark, "export", folder, folder) == 1
    assert (
        "which no export wrote" in capsys.readouterr().err
        and open_tables(spark, folder)["judge"].count() == 1
    )


def test_dashboard_reports_metrics_before_and_after_write_requests(
    spark, data, made, tmp_path
):
    reference_db = ReferenceDatabase(data.rows)
    list(reference_db.apply())
    updated_data = made(**{name: reference_db.table(name) for name in SPECS})
    metrics_df = dashboard.run_refresh_dashboard_after_writes(
        spark, data.folder, str(tmp_path)
    )
    assert_schema_and_unique_key("refresh_dashboard_after_writes", metrics_df)
    for phase, tables in (("before", data), ("after", updated_data)):
        reports = {
            name: tables.query(read_library_sql("reports", name))
            for name in dashboard.REPORTS
        }
        expected = dashboard.get_dashboard_metrics(
            {name: spark.createDataFrame(rows) for name, rows in reports.items()}
        )
        assert_same_rows(
            metrics_df.filter(f"phase = '{phase}'").drop("phase"),
            collect_records(expected),
        )

    assert (
        run_cli(
            spark,
            "dashboard",
            data.folder,
            f"{data.folder}/write_request.parquet",
            tmp_path,
        )
        == 0
    )
    for name, spec in SPECS.items():
        exported = pyarrow.parquet.read_table(
            tmp_path / f"{name}.parquet", columns=spec.file_columns
        )
        assert_same_rows(exported.to_pylist(), updated_data.rows[name])


def write_without_success_markers(data, folder: Path) -> str:
    for name in ANALYSIS_TABLES:
        table = pyarrow.parquet.read_table(f"{data.folder}/{name}.parquet")
        (folder / f"{name}.parquet").mkdir()
        for index, part in enumerate((table[:5], table[5:])):
            pyarrow.parquet.write_table(
                part, folder / f"{name}.parquet" / f"part-{index}.parquet"
            )
    return str(folder)


def test_job_result_can_be_saved_and_queried(spark, dirty, tmp_path, capsys):
    assert run_cli(spark, "job", "status_funnel", dirty.folder, "--save", tmp_path) == 0
    assert "In Development" in capsys.readouterr().out
    assert run_cli(spark, "sql", tmp_path, "SELECT sum(total) FROM status_funnel") == 0
    assert f"|{len(dirty.rows['project'])} " in capsys.readouterr().out
