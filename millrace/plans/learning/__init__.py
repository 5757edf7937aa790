"""Exploratory analysis of a learning platform's log of answered questions and watched lectures."""

from millrace.plans.learning.accuracy import (
    learning_accuracy_breakdown,
    learning_elapsed_box_stats,
    learning_running_accuracy,
    learning_time_bins,
    learning_user_accuracy_histogram,
)
from millrace.plans.learning.loading import (
    learning_approx_profile,
    learning_sample,
    load_learning_log,
)

__all__ = [
    "learning_accuracy_breakdown",
    "learning_approx_profile",
    "learning_elapsed_box_stats",
    "learning_running_accuracy",
    "learning_sample",
    "learning_time_bins",
    "learning_user_accuracy_histogram",
    "load_learning_log",
]
