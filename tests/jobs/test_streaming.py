"""Streaming results must match batch results regardless of event order, micro-batch boundaries and restarts."""

import random
import shutil
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from millrace import streaming
from millrace.sources.outputs import Outputs
from millrace.streaming.counts import HourlyStatsStream
from tests import awkward
from tests.support import make_arrow_table, write_tables


def write_action_batch(data_dir: str, batch_index: int, actions: list[tuple]) -> None:
    table_dir = Path(data_dir, "user_actions.parquet")
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table("user_actions", actions), table_dir / f"{batch_index}.parquet"
    )


def run_with_restarts(spark, tmp_path, job_name):
    """Write randomly ordered actions in batches of decreasing size, running the job after each batch.

    Return the input directory and the final result.
    """
    data_dir = write_tables(tmp_path / "data", user_info=awkward.user_info())
    actions = awkward.user_actions()
    random.Random(job_name).shuffle(actions)
    for batch_index, batch in enumerate(
        (actions[:400], actions[400:660], actions[660:])
    ):
        write_action_batch(data_dir, batch_index, batch)
        result_df = getattr(streaming, job_name)(
            spark, data_dir, str(tmp_path / "output")
        )
    return data_dir, result_df


class CrashingStatsStream(HourlyStatsStream):
    """Stream that fails once, after writing a micro-batch but before Spark commits it to the checkpoint."""

    has_crashed = False

    def merge(self, updates_df, batch):
        super().merge(updates_df, batch)
        if not self.has_crashed:
            self.has_crashed = True
            raise OSError("lost the connection")


def test_missing_checkpoint_fails_job_instead_of_dropping_rows(
    spark, awkward_dir, tmp_path
):
    streaming.stream_hourly_stats(spark, awkward_dir, str(tmp_path / "before"))
    shutil.copytree(
        tmp_path / "before" / "hourly_stats", tmp_path / "after" / "hourly_stats"
    )
    with pytest.raises(StreamingQueryException, match="another stream"):
        streaming.stream_hourly_stats(spark, awkward_dir, str(tmp_path / "after"))


def test_freshness_monitor_reports_no_statistics_for_empty_input(spark, tmp_path):
    (tmp_path / "user_actions.parquet").mkdir()
    assert streaming.bot_freshness_monitor(
        spark, str(tmp_path), str(tmp_path / "output")
    ).isEmpty()
    assert (
        Outputs(spark, str(tmp_path / "output")).load("freshness")["status"]
        == "no statistics yet"
    )


def test_every_log_file_starts_with_header(spark, awkward_dir, tmp_path):
    streaming.ingest_action_log(spark, awkward_dir, str(tmp_path))
    first_lines = {
        file.read_bytes().split(b"\n")[0]
        for file in (tmp_path / "action_log").glob("*.csv")
    }
    assert first_lines == {b"user_id;timestamp;action"}
