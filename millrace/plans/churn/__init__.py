"""Telecom subscriber profiling and churn prediction."""

from millrace.plans.churn.exploration import (
    churn_best_split,
    churn_rate_by_category,
    churn_roc_pr_curve,
    churn_threshold_sweep,
    subscriber_category_profile,
)
from millrace.plans.churn.features import (
    subscriber_feature_encoding,
    subscriber_stratified_split,
)
from millrace.plans.churn.logistic import (
    churn_logistic_descent,
    churn_random_search,
    churn_stochastic_descent,
)
from millrace.plans.churn.naive_bayes import churn_mixed_naive_bayes
from millrace.plans.churn.neighbours import churn_knn_vote
from millrace.plans.churn.saved_models import churn_saved_model_scoring
from millrace.plans.churn.support_vectors import churn_kernel_svm, churn_linear_svm

__all__ = [
    "churn_best_split",
    "churn_kernel_svm",
    "churn_knn_vote",
    "churn_linear_svm",
    "churn_logistic_descent",
    "churn_mixed_naive_bayes",
    "churn_random_search",
    "churn_rate_by_category",
    "churn_roc_pr_curve",
    "churn_saved_model_scoring",
    "churn_stochastic_descent",
    "churn_threshold_sweep",
    "subscriber_category_profile",
    "subscriber_feature_encoding",
    "subscriber_stratified_split",
]
