from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from millrace.plans import churn
from millrace.plans.churn.features import (
    NUMERIC_COLUMNS,
    ModelInput,
    encode_new_subscribers,
    read_labelled_subscribers,
    split_subscribers,
)
from millrace.plans.churn.logistic import predict_churn
from millrace.plans.churn.saved_models import MODEL_NAMES, score_subscribers
from millrace.sources.tables import read_table
from tests.support import pairwise_auc, write_tables


def assert_predicts_churn(predictions_pdf: pd.DataFrame, test_fraction: float) -> None:
    test_pdf = predictions_pdf[predictions_pdf.split_name == "test"]
    assert (
        predictions_pdf.subscriber_id.nunique() == len(predictions_pdf) == 3000
        and abs(len(test_pdf) - 3000 * test_fraction) <= 1
    )
    assert (predictions_pdf.prediction == (predictions_pdf.probability > 0.5)).all()
    assert pairwise_auc(zip(test_pdf.probability, test_pdf.label)) >= 0.8


def test_stratified_split_balances_test_set_and_folds(spark, awkward_dir):
    for _, class_pdf in (
        churn.subscriber_stratified_split(spark, awkward_dir)
        .toPandas()
        .groupby("label")
    ):
        assert (
            (class_pdf.split_name == "test").sum()
            == class_pdf.fold.isna().sum()
            == round(len(class_pdf) / 5)
        )
        assert (
            set(class_pdf.fold.dropna()) == set(range(5))
            and np.ptp(class_pdf.fold.value_counts()) <= 1
        )


def test_new_subscribers_use_saved_encoding_with_zeros_for_unseen_category(
    spark, awkward_dir, tmp_path
):
    known_row = churn.subscriber_feature_encoding(
        spark, awkward_dir, str(tmp_path)
    ).first()
    subscriber_df = read_table(spark, awkward_dir, "subscribers").where(
        col("subscriber_id") == known_row.subscriber_id
    )
    encoded_row = encode_new_subscribers(
        subscriber_df.withColumn("gender", lit("unseen")), str(tmp_path)
    ).first()
    assert (
        encoded_row.label_codes == [-1, *known_row.label_codes[1:]]
        and encoded_row[3:] == known_row[3:]
    )
    assert list(np.flatnonzero(encoded_row.one_hot)) == list(
        np.flatnonzero(known_row.one_hot)[1:]
    )


def test_logistic_gradient_descent_matches_numpy(spark, medium_dir):
    subscribers_pdf = pd.read_parquet(f"{medium_dir}/subscribers.parquet").dropna(
        subset=["tenure", "monthly_charges"]
    )
    features = subscribers_pdf[["tenure", "monthly_charges"]].to_numpy()
    labels = (subscribers_pdf.churn == "Yes").to_numpy()
    design_matrix = np.column_stack(
        [
            np.ones(len(subscribers_pdf)),
            (features - features.mean(axis=0)) / features.std(axis=0),
        ]
    )
    weights = np.zeros(3)
    for _ in range(1000):
        weights -= (
            0.1
            * (1 / (1 + np.exp(-design_matrix @ weights)) - labels)
            @ design_matrix
            / len(subscribers_pdf)
        )
    probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
    result_pdf = churn.churn_logistic_descent(spark, medium_dir).toPandas()
    assert result_pdf.weight.to_numpy() == pytest.approx(weights, abs=1e-9)
    assert result_pdf.log_loss[0] == pytest.approx(
        -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()
    )
    assert result_pdf.accuracy[0] == pytest.approx(
        ((probabilities >= 0.5) == labels).mean()
    )


def test_random_search_evaluates_only_first_best_trial_on_test_set(spark, medium_dir):
    trials_pdf = churn.churn_random_search(spark, medium_dir).toPandas()
    assert len(trials_pdf.drop_duplicates(["penalty", "c_value", "max_steps"])) == 20
    assert list(np.flatnonzero(trials_pdf.is_best)) == [
        trials_pdf.mean_accuracy.argmax()
    ]
    assert (trials_pdf.test_accuracy.notna() == trials_pdf.is_best).all()
    assert trials_pdf.test_accuracy.max() >= 0.79


def test_best_linear_svm_meets_recall_threshold(spark, medium_dir):
    sweep_pdf = churn.churn_linear_svm(spark, medium_dir).toPandas()
    assert len(sweep_pdf) == 6 and list(np.flatnonzero(sweep_pdf.is_best)) == [
        sweep_pdf.test_recall.argmax()
    ]
    assert sweep_pdf.test_recall.max() >= 0.65


def test_all_svm_kernels_meet_recall_threshold(spark, medium_dir):
    recall_by_kernel = dict(
        churn.churn_kernel_svm(spark, medium_dir)
        .select("kernel", "test_recall")
        .collect()
    )
    assert (
        set(recall_by_kernel) == {"linear", "rbf", "poly"}
        and min(recall_by_kernel.values()) >= 0.65
    )


def test_knn_vote_matches_brute_force(spark, small_dir):
    result_pdf = (
        churn.churn_knn_vote(spark, small_dir).toPandas().set_index("subscriber_id")
    )
    subscribers_pdf = (
        read_labelled_subscribers(spark, small_dir)
        .toPandas()
        .set_index("subscriber_id")[[*NUMERIC_COLUMNS, "label"]]
        .dropna()
    )
    train_pdf = subscribers_pdf.drop(result_pdf.index).sort_index()
    scaled_pdf = (subscribers_pdf / train_pdf.std(ddof=0))[list(NUMERIC_COLUMNS)]
    distances = np.linalg.norm(
        scaled_pdf.loc[result_pdf.index].to_numpy()[:, None]
        - scaled_pdf.loc[train_pdf.index].to_numpy(),
        axis=2,
    )
    churn_rates = train_pdf.label.to_numpy()[
        np.argsort(distances, kind="stable")[:, :10]
    ].mean(axis=1)
    assert abs(len(result_pdf) - len(subscribers_pdf) / 5) <= 1
    assert (
        np.allclose(result_pdf.churned_share, churn_rates)
        and (result_pdf.prediction == churn_rates.round()).all()
    )


def test_one_hot_encodes_every_value_of_high_cardinality_column(spark, tmp_path):
    rows = [
        {"subscriber_id": f"s{i}", "payment_method": f"way {i % 40}"}
        for i in range(400)
    ]
    model_input = ModelInput.of(
        split_subscribers(
            spark, write_tables(tmp_path, subscribers=rows), Fraction(1, 5)
        )
    )
    indicators = model_input.one_hot(np.stack(model_input.rows.toPandas().features))[
        :, : -len(NUMERIC_COLUMNS)
    ]
    assert indicators.sum(axis=0).tolist() == [10] * 40


def test_saved_models_score_unlabelled_subscribers(spark, medium_dir, tmp_path):
    def negate_accuracy(confusion_matrix):
        return -confusion_matrix.accuracy

    result_pdf = churn.churn_saved_model_scoring(
        spark, medium_dir, str(tmp_path), negate_accuracy
    ).toPandas()
    test_sets = {
        name: result_pdf[
            (result_pdf.model_name == name) & (result_pdf.split_name == "test")
        ]
        for name in MODEL_NAMES
    }
    assert all(
        len(test_pdf) == 1050
        and pairwise_auc(zip(test_pdf.score, test_pdf.label)) >= 0.8
        for test_pdf in test_sets.values()
    )
    assert (
        result_pdf.prediction
        == (result_pdf.score > np.where(result_pdf.model_name == "svm", 0, 0.5))
    ).all()
    expected_model = min(
        test_sets,
        key=lambda name: (test_sets[name].label == test_sets[name].prediction).mean(),
    )
    assert set(result_pdf[result_pdf.is_best].model_name) == {expected_model}

    known_row = result_pdf[result_pdf.model_name == "forest"].iloc[0]
    unlabelled_df = read_table(spark, medium_dir, "subscribers").drop("churn")
    known_df = unlabelled_df.where(col("subscriber_id") == known_row.subscriber_id)
    unseen_df = known_df.withColumns(
        {
            "subscriber_id": lit("new"),
            "gender": lit("unseen"),
            "total_charges": lit("_"),
        }
    )
    scored_df = score_subscribers(known_df.union(unseen_df), str(tmp_path), ["forest"])
    scores = dict(scored_df.select("subscriber_id", "score").collect())
    assert (
        scores[known_row.subscriber_id] == known_row.score and 0 <= scores["new"] <= 1
    )


def test_mixed_naive_bayes_matches_kde_gaussian_and_laplace_reference(
    spark, awkward_dir
):
    subscribers_pdf = (
        read_labelled_subscribers(spark, awkward_dir)
        .toPandas()
        .dropna(subset=list(NUMERIC_COLUMNS))
        .set_index("subscriber_id")
    )

    def compute_joint_likelihood(class_pdf):
        tenure_density = np.exp(
            -0.5
            * (subscribers_pdf.tenure.to_numpy()[:, None] - class_pdf.tenure.to_numpy())
            ** 2
        ).mean(axis=1)
        std = class_pdf.monthly_charges.std(ddof=0)
        median = class_pdf.total_charges.median()
        monthly_density = (
            np.exp(
                -0.5
                * (
                    (subscribers_pdf.monthly_charges - class_pdf.monthly_charges.mean())
                    / std
                )
                ** 2
            )
            / std
        )
        scale = (class_pdf.total_charges - median).abs().mean()
        return (
            len(class_pdf)
            * tenure_density
            * monthly_density
            * np.exp(-(subscribers_pdf.total_charges - median).abs() / scale)
            / scale
        )

    retention_likelihood, churn_likelihood = (
        compute_joint_likelihood(subscribers_pdf[subscribers_pdf.label == label])
        for label in (0, 1)
    )
    result_pdf = (
        churn.churn_mixed_naive_bayes(spark, awkward_dir)
        .toPandas()
        .set_index("subscriber_id")
    )
    assert result_pdf.probability.to_dict() == pytest.approx(
        (churn_likelihood / (retention_likelihood + churn_likelihood)).to_dict()
    )
    with pytest.raises(ValueError, match="don't match"):
        churn.churn_mixed_naive_bayes(spark, awkward_dir, ["gaussian", "laplace"])


def test_sgd_uses_one_sample_per_step_and_predicts_with_final_weights(
    spark, medium_dir, tmp_path
):
    subscribers_pdf = pd.read_parquet(f"{medium_dir}/subscribers.parquet").dropna(
        subset=["tenure", "monthly_charges"]
    )
    features = subscribers_pdf[["tenure", "monthly_charges"]].to_numpy()
    labels = (subscribers_pdf.churn == "Yes").to_numpy()
    design_matrix = np.column_stack(
        [
            np.ones(len(subscribers_pdf)),
            (features - features.mean(axis=0)) / features.std(axis=0),
        ]
    )
    result_pdf = churn.churn_stochastic_descent(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    weight_history = np.stack(result_pdf.weights)
    probabilities = 1 / (1 + np.exp(-weight_history @ design_matrix.T))
    assert len(weight_history) == 1001 and not weight_history[0].any()
    assert np.allclose(
        result_pdf.log_loss,
        -np.log(np.where(labels, probabilities, 1 - probabilities)).mean(axis=1),
    )
    for weight_update, previous_probabilities in zip(
        np.diff(weight_history, axis=0), probabilities
    ):
        assert (
            np.abs(
                weight_update
                + 0.01 * (previous_probabilities - labels)[:, None] * design_matrix
            )
            .max(axis=1)
            .min()
            < 1e-12
        )
    predictions_pdf = predict_churn(
        read_table(spark, medium_dir, "subscribers").drop("churn"), str(tmp_path)
    ).toPandas()
    assert np.allclose(predictions_pdf.probability.dropna(), probabilities[-1])
