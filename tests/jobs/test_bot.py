"""Tests for the bot jobs. All chat messages, log lines and replies are synthetic."""

import csv
import re
from datetime import datetime, timedelta

import pytest

from millrace.operators.frames import create_small_dataframe
from millrace.operators.integrity import IntegrityError
from millrace.plans import bot
from millrace.plans.bot import exports as export_jobs
from millrace.plans.bot.logs import extract_replies, load_application_log
from millrace.sources.outputs import Outputs
from millrace.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_cached_rdd_ids,
    with_read_counter,
    collect_tuples,
    write_tables,
)

NOON = datetime(2025, 3, 1, 12)
ACTIONS = [
    (1, 5, NOON, "question: why?", None),
    (2, 5, NOON + timedelta(seconds=2), "answer", None),
    (3, 6, NOON - timedelta(days=3), "start", None),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_tables(
        tmp_path / "data",
        user_actions=ACTIONS,
        user_info=[(5, "X", "en", NOON)],
        qa_pairs=[],
    )


def test_mart_refresh_upserts_rows_and_is_idempotent(spark, data_dir, tmp_path):
    upsert_counts = []
    for as_of in (NOON, NOON + timedelta(hours=1), NOON + timedelta(hours=1)):
        mart_df = bot.bot_analytics_mart_refresh(
            spark, data_dir, str(tmp_path), [as_of]
        )
        report = Outputs(spark, str(tmp_path)).load("mart_refresh")
        upsert_counts.append((report["inserted"], report["updated"]))
    assert upsert_counts == [(1, 0), (1, 1), (0, 0)]
    result_df = mart_df.select("content", "response_time_seconds", "is_successful")
    assert_same_rows(
        collect_tuples(result_df), [(" why?", 2.0, True), ("answer", None, False)]
    )


def test_store_init_is_idempotent_and_quarantines_unknown_users(
    spark, data_dir, tmp_path
):
    first_run, second_run = (
        collect_tuples(bot.bot_store_init(spark, data_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert_same_rows(first_run, second_run)
    assert ("user_actions", "table", 2, 1) in second_run
    assert collect_tuples(
        spark.sql("SELECT question_id, answer_id FROM detailed_qa_stats")
    ) == [(1, 2)]
    quarantine_df = (
        Outputs(spark, str(tmp_path)).table("quarantine/user_actions").read()
    )
    assert collect_tuples(quarantine_df.select("action_id", "reason")) == [
        (3, "unknown_user")
    ]


@pytest.mark.parametrize(
    ("extra", "problem"),
    [(ACTIONS[0], "more than once"), ((9, 5, NOON, None, None), "required")],
)
def test_store_init_rejects_constraint_violations(spark, tmp_path, extra, problem):
    invalid_data_dir = write_tables(
        tmp_path, user_actions=[*ACTIONS, extra], user_info=[], qa_pairs=[]
    )
    with pytest.raises(IntegrityError, match=problem):
        bot.bot_store_init(spark, invalid_data_dir)


def test_export_bundle_does_not_overwrite_previous_export(spark, data_dir, tmp_path):
    export_dir = tmp_path / "exports"
    counts = collect_tuples(bot.bot_export_bundle(spark, data_dir, str(export_dir)))
    original_contents = {file: file.read_bytes() for file in export_dir.rglob("*.csv")}
    assert_same_rows(
        collect_tuples(bot.bot_export_bundle(spark, data_dir, str(export_dir))), counts
    )
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )
    assert [
        bool(re.fullmatch(r"\d{8}_\d{6}", bundle.name))
        for bundle in export_dir.iterdir()
    ] == [True, True]


def test_export_bundle_limits_source_scans_and_releases_cache(
    spark, no_broadcast, monkeypatch, small_dir
):
    rows_read = spark.sparkContext.accumulator(0)
    initial_cached_ids = get_cached_rdd_ids(spark)

    def read_table_with_counter(spark, data_dir, name):
        df = read_table(spark, data_dir, name)
        return with_read_counter(df, rows_read) if name == "user_actions" else df

    monkeypatch.setattr(export_jobs, "read_table", read_table_with_counter)
    action_count = dict(collect_tuples(bot.bot_export_bundle(spark, small_dir)))[
        "user_actions"
    ]
    # One scan each for the events, the question texts, the mart, the hourly counts, the row count and the export.
    assert action_count <= rows_read.value <= 6 * action_count
    assert get_cached_rdd_ids(spark) <= initial_cached_ids


@pytest.mark.parametrize(
    ("actions", "counts"),
    [
        (
            [
                *ACTIONS,
                *ACTIONS[:2],
                (4, None, NOON, "question: who?", None),
                (5, None, NOON + timedelta(seconds=1), "answer", None),
                (6, 5, None, "question: when?", ""),
                (7, 6, NOON - timedelta(hours=2), "", None),
                (8, 6, NOON + timedelta(hours=23), None, None),
            ],
            {"user_actions": 10, "action_stats": 6, "qa_stats": 4, "analytics": 5},
        ),
        (
            [(1, 5, None, "answer", None)],
            {"user_actions": 1, "action_stats": 1, "qa_stats": 0, "analytics": 0},
        ),
    ],
    ids=["nulls_and_repeats", "no_times"],
)
def test_export_bundle_matches_views_on_edge_cases(
    spark, no_broadcast, tmp_path, actions, counts
):
    input_dir = write_tables(
        tmp_path / "data", user_actions=actions, user_info=[], qa_pairs=[]
    )
    counts_df = bot.bot_export_bundle(spark, input_dir, str(tmp_path / "exports"))
    assert dict(collect_tuples(counts_df)) == {"user_info": 0, "qa_pairs": 0, **counts}
    latency_df, (qa_stats_dir,) = bot.bot_question_latency(
        spark, input_dir
    ), tmp_path.glob("exports/*/qa_stats")
    assert_same_rows(
        collect_tuples(
            export_jobs.EXPORT_FORMAT.read(spark, str(qa_stats_dir), latency_df.schema)
        ),
        collect_tuples(latency_df),
    )


def test_stats_export_is_sorted_by_timestamp_descending(spark, small_dir, tmp_path):
    bot.bot_stats_export(spark, small_dir, str(tmp_path))
    timestamps = []
    for file in sorted(tmp_path.glob("user_actions_*/*.csv")):
        with file.open(newline="", encoding="utf-8") as csv_file:
            timestamps += [row["ts"] for row in csv.DictReader(csv_file)]
    assert timestamps and timestamps == sorted(timestamps, reverse=True)


def test_log_loader_parses_valid_lines_and_counts_malformed_lines(spark, tmp_path):
    lines = [
        "2025-03-01 12:00:00,050 - bot - INFO - Logged action for user -5: question: a - b: c ",
        "2025-03-01 12:00:01,000 - bot - INFO - Logged action for user 6: ",
        "2025-03-01 12:00:02,000 - bot.handler - ERROR - Request failed",
        "Trace follows",
        "2025-02-30 12:00:00,000 - bot - INFO - no such day",
    ]
    (tmp_path / "bot.log").write_text("\n".join(lines))
    log_df = load_application_log(
        spark, str(tmp_path / "bot.log"), str(tmp_path / "output")
    )
    assert collect_tuples(
        log_df.select("log_time", "log_level", "user_id", "action_text")
    ) == [
        (NOON + timedelta(milliseconds=50), "INFO", -5, "question: a - b: c "),
        (NOON + timedelta(seconds=1), "INFO", 6, ""),
        (NOON + timedelta(seconds=2), "ERROR", None, None),
    ]
    assert Outputs(spark, str(tmp_path / "output")).load("log_parsing") == {
        "unparsed_lines": 2
    }


def test_extract_replies_uses_fallback_when_text_is_missing(spark):
    valid_reply = '{"result": {"alternatives": [{"message": {"text": "a\\n\\"b\\""}}, {"message": {"text": "other"}}]}}'
    replies = [
        valid_reply,
        '{"result": {"alternatives": []}}',
        '{"result": 5}',
        "[]",
        "Bad gateway",
        "",
        None,
    ]
    extracted_df = extract_replies(
        create_small_dataframe(spark, zip(replies), "reply string")
    )
    assert collect_tuples(extracted_df) == [
        ('a\n"b"', False),
        *[("No reply.", True)] * 6,
    ]
