"""Tests for streaming jobs: file-by-file processing with restarts must match a single batch run."""

import pyarrow.parquet
import pytest

from stageflow import Store
from stageflow.schema import HISTORY, SPECS
from stageflow.streaming import history, requests
from stageflow.streaming.ingest import ingested_entries, stream_history_ingest


@pytest.fixture
def stop_after_publishing(monkeypatch):
    """Return a runner that fails a stream after it publishes a batch but before Spark commits it to the checkpoint."""

    def run(action) -> None:
        original_publish = Store.publish

        def publish_then_fail(*args, **kwargs):
            original_publish(*args, **kwargs)
            raise RuntimeError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Store, "publish", publish_then_fail)
            action()

    return run


def test_streamed_csv_files_are_split_and_parsed_like_batch_loads(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    input_dir = tmp_path / "csv"
    header = ",".join(SPECS[HISTORY].file_columns)
    input_dir.mkdir()
    for filename, line_ending, ids in (
        ("crlf [1].csv", "\r\n", range(50)),
        ("lf 100%.csv", "\n", range(50, 100)),
    ):
        lines = [
            header,
            *(f'{id},1,Idea,2024-01-01 00:00:00,a 5" bot,"x\ny"' for id in ids),
            "",
        ]
        (input_dir / filename).write_bytes(line_ending.join(lines).encode())
    args = (spark, str(input_dir), spark.range(2), str(tmp_path / "out"))
    loaded_df = stream_history_ingest(*args)[HISTORY].select(
        "id", "changed_by", "notes"
    )
    assert sorted(loaded_df.collect()) == [
        (id, 'a 5" bot', "x\ny") for id in range(100)
    ]

    # This malformed file is synthetic test data.
    (input_dir / "open.csv").write_text(
        f'{header}\n100,1,Idea,2024-01-01 00:00:00,,"x\n'
    )
    with pytest.raises(
        Exception, match="open.csv, line 2: a quoted value is never closed"
    ):
        stream_history_ingest(*args)
    (input_dir / "open.csv").write_text(
        f'{header}\n100,1,Idea,2024-01-01 00:00:00,,"x"\n'
    )
    assert stream_history_ingest(*args)[HISTORY].count() == 101


def test_stream_source_directory_must_exist_but_may_be_empty(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=HISTORY):
        history.run_stream_delivery_times(spark, str(tmp_path))
    (tmp_path / f"{HISTORY}.parquet").mkdir()
    assert history.run_stream_delivery_times(spark, str(tmp_path)).isEmpty()


def test_stream_rejects_output_directory_of_another_stream(spark, made, tmp_path):
    folder = made().folder
    history.run_stream_delivery_times(spark, folder, str(tmp_path))
    with pytest.raises(FileExistsError, match="cannot resume"):
        history.run_stream_current_status(spark, folder, str(tmp_path))
