"""Check physical plans for predicate pushdown, column pruning and unnecessary shuffles."""

import re

import pytest

from millrace.cli import jobs
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        ("shop_approved_in_period", "EqualTo(order_status,Approved)", "job_title"),
        ("shop_customer_selections", "In(brand", "product_size"),
        ("learning_running_accuracy", "EqualTo(content_type_id,0)", "prior_question"),
        (
            "text_structure_signals",
            "StringStartsWith(action_text,question:)",
            "country",
        ),
        ("wells_productive_slice", "GreaterThan(prod,5000.0)", "brittle"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_dir, job, pushed, unread
):
    plan = get_physical_plan(jobs()[job](spark, small_dir))
    assert pushed in "".join(re.findall("PushedFilters: .*", plan))
    assert unread not in "".join(re.findall("ReadSchema: .*", plan))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("bot_hourly_stats", 1),
        ("action_history_features", 1),
        ("action_context_prediction", 2),
        ("weather_clean", 1),
        ("demand_dense_calendar", 2),
        ("shop_first_transactions", 1),
        ("learning_sample", 0),
    ],
)
def test_shuffle_counts(spark, small_dir, job, shuffles):
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange", get_physical_plan(jobs()[job](spark, small_dir))
            )
        )
        == shuffles
    )


def test_filter_is_pushed_down_through_salted_join(spark, no_broadcast, medium_dir):
    plan = get_physical_plan(
        jobs()["bot_actions_detailed"](spark, medium_dir).where("action_id = 5")
    )
    assert "EqualTo(action_id,5)" in plan


def test_question_latency_scans_user_actions_once_after_materializing_events(
    spark, no_broadcast, small_dir
):
    assert (
        get_physical_plan(jobs()["bot_question_latency"](spark, small_dir)).count(
            "user_actions.parquet"
        )
        == 1
    )
