"""Exploratory analysis of gas wells and production models based on rock properties."""

from millrace.plans.wells.descent import (
    wells_coordinate_descent,
    wells_descent_loss_history,
    wells_gradient_descent,
    wells_minibatch_descent,
)
from millrace.plans.wells.exploration import (
    synthetic_training_points,
    wells_convex_hull,
    wells_density_clusters,
    wells_density_estimates,
    wells_numeric_profile,
    wells_outlier_cleaning,
    wells_productive_slice,
)
from millrace.plans.wells.model_comparison import wells_model_comparison
from millrace.plans.wells.nonlinear import (
    wells_knn_regression,
    wells_random_forest,
    wells_tree_depth_sweep,
    wells_variance_split,
)
from millrace.plans.wells.regression import (
    wells_bagging_oob,
    wells_collinearity_report,
    wells_least_squares,
)

__all__ = [
    "synthetic_training_points",
    "wells_bagging_oob",
    "wells_collinearity_report",
    "wells_convex_hull",
    "wells_coordinate_descent",
    "wells_density_clusters",
    "wells_density_estimates",
    "wells_descent_loss_history",
    "wells_gradient_descent",
    "wells_knn_regression",
    "wells_least_squares",
    "wells_minibatch_descent",
    "wells_model_comparison",
    "wells_numeric_profile",
    "wells_outlier_cleaning",
    "wells_productive_slice",
    "wells_random_forest",
    "wells_tree_depth_sweep",
    "wells_variance_split",
]
