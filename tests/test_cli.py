from millrace import cli, streaming
from millrace.sources.stored_table import StoredTable


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(cli.jobs()) and all(
        line.endswith(".") for line in lines
    )


def test_every_streaming_job_is_registered():
    assert set(streaming.STREAMS) == set(streaming.__all__)


def test_run_accepts_parameters_and_writes_result_table(
    spark, small_dir, tmp_path, capsys
):
    cli.main(
        [
            "run",
            "learning_time_bins",
            small_dir,
            "--output",
            str(tmp_path),
            "--set",
            "bins=4",
        ]
    )
    result_path = str(tmp_path / "results" / "learning_time_bins")
    cli.main(["compact", result_path])
    assert StoredTable.open(spark, result_path).read().count() == 4
    assert "No longer needed" in capsys.readouterr().out


def test_run_accepts_date_parameters(spark, small_dir, tmp_path):
    date_args = ["--set", "first_day=2017-06-01", "--set", "last_day=2017-06-30"]
    cli.main(
        [
            "run",
            "shop_approved_in_period",
            small_dir,
            "--output",
            str(tmp_path),
            *date_args,
        ]
    )
    rows = (
        StoredTable.open(spark, str(tmp_path / "results" / "shop_approved_in_period"))
        .read()
        .collect()
    )
    assert {row.transaction_date.month for row in rows} == {6}
