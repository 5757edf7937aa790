"""Pairwise correlations between columns with missing values."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    covar_samp,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from millrace.functions.numbers import all_finite
from millrace.operators.frames import create_small_dataframe


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``pair_count``, sample ``covariance`` and ``correlation`` for each pair of columns.

    ``feature_a`` precedes ``feature_b`` in ``columns``. Each pair uses only the rows where both values are finite.
    The correlation is null unless both columns vary over those rows.
    """
    values_df = df.select(array(*columns).alias("row")).select(
        "row", posexplode("row").alias("i", "a")
    )
    value_pairs_df = values_df.select("i", "a", posexplode("row").alias("j", "b"))
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    stats_df = (
        value_pairs_df.where((col("i") < col("j")) & all_finite(["a", "b"]))
        .groupBy("i", "j")
        .agg(
            count("*").alias("pair_count"),
            covar_samp("a", "b").alias("covariance"),
            when(both_vary, correlation).alias("correlation"),
        )
    )
    feature_pairs = (
        (i, j, feature_a, feature_b)
        for (i, feature_a), (j, feature_b) in combinations(enumerate(columns), 2)
    )
    feature_pairs_df = create_small_dataframe(
        df.sparkSession,
        feature_pairs,
        "i int, j int, feature_a string, feature_b string",
    )
    return (
        feature_pairs_df.join(stats_df, ["i", "j"], "left")
        .drop("i", "j")
        .fillna(0, "pair_count")
    )
