import math

import numpy as np
import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError

from millrace.operators.frames import create_small_dataframe
from millrace.plans import learning
from millrace.plans.learning.catalogues import summarise_sections
from tests.support import assert_same_rows, collect_tuples

HEADER = (
    "row_id,ts_ms,user_id,content_id,content_type_id,task_container_id,user_answer,answered_correctly,"
    "prior_question_elapsed_time,prior_question_had_explanation\n"
)


def test_load_audits_nulls_duplicates_and_unknown_answers(spark, tmp_path):
    (tmp_path / "log.csv").write_text(
        HEADER
        + "1,0,7,3,0,0,1,1,,\n2,0,7,3,0,0,1,1,,\n3,9,7,3,1,1,-1,-1,NaN,True\n4,9,8,3,0,1,2,0,5.5,false\n"
    )
    checks = learning.load_learning_log(spark, str(tmp_path / "log.csv")).collect()
    assert len(checks) == 13
    assert {row.check_name: row.row_percent for row in checks if row.row_count} == {
        "rows": 100,
        "duplicate_rows": 25,
        "unknown_answers": 25,
        "null_prior_question_elapsed_time": 75,
        "null_prior_question_had_explanation": 50,
    }


def test_load_fails_when_value_overflows_column_type(spark, tmp_path):
    (tmp_path / "log.csv").write_text(HEADER + "1,0,7,3,0,40000,1,1,,\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        learning.load_learning_log(spark, str(tmp_path / "log.csv"))


def test_rows_join_to_catalogue_for_their_content_type(spark, tmp_path):
    (tmp_path / "questions.csv").write_text("question_id,test_section\n3,1\n")
    (tmp_path / "lectures.csv").write_text(
        "lecture_id,test_section,type_of\n3,2,concept\n"
    )
    log_df = create_small_dataframe(
        spark,
        [
            (7, 3, 0, 1),
            (7, 3, 0, 0),
            (8, 3, 0, -1),
            (7, 3, 1, -1),
            (7, 3, 2, 1),
            (7, 4, 0, 1),
        ],
        "user_id bigint, content_id bigint, content_type_id int, answered_correctly int",
    )
    summary_df = summarise_sections(
        log_df, str(tmp_path / "questions.csv"), str(tmp_path / "lectures.csv")
    )
    assert_same_rows(
        collect_tuples(summary_df),
        [
            (0, 1, None, 3, 2, 0.5),
            (0, None, None, 1, 1, 1.0),
            (1, 2, "concept", 1, 1, None),
        ],
    )


def test_approximate_profile_is_within_error_bounds(spark, medium_dir):
    log_pdf = pd.read_parquet(f"{medium_dir}/learning_log.parquet")
    for row in learning.learning_approx_profile(spark, medium_dir).collect():
        values = log_pdf[row.column_name].dropna()
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.03)
        for probability, quartile in (
            (0.25, row.q1),
            (0.5, row.median_value),
            (0.75, row.q3),
        ):
            assert (
                (values < quartile).mean() - 0.002
                <= probability
                <= (values <= quartile).mean() + 0.002
            )


def test_samples_have_expected_size_and_are_unbiased(spark, medium_dir):
    flags_pdf = learning.learning_sample(spark, medium_dir, size=2000).toPandas()
    assert flags_pdf.in_fixed.sum() == 2000
    assert abs(flags_pdf.in_fraction.sum() - len(flags_pdf) / 10) < 5 * math.sqrt(
        0.09 * len(flags_pdf)
    )
    in_first_half = flags_pdf.row_id < np.median(flags_pdf.row_id)
    for sample_mask in (flags_pdf.in_fixed, flags_pdf.in_fraction):
        assert abs(in_first_half[sample_mask].mean() - 0.5) < 2.5 / math.sqrt(
            sample_mask.sum()
        )


def test_fixed_size_sample_larger_than_log_includes_all_rows(spark, small_dir):
    assert learning.learning_sample(spark, small_dir).where("NOT in_fixed").isEmpty()
