"""Out-of-fold predictions for labelled rows, using k-fold cross-fitting."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.models.classifiers import ClassProblem
from millrace.models.refit import PARALLEL_FITS, NothingToFit


def _assign_fold(features: Column, num_folds: int, seed: int) -> Column:
    feature_hash = F.xxhash64(F.lit(seed), features.cast("array<double>"))
    return F.pmod(feature_hash, F.lit(num_folds)).cast("int")


def classify_out_of_fold(
    problem: ClassProblem,
    classifier: Estimator,
    df: DataFrame,
    num_folds: int,
    seed: int,
) -> DataFrame:
    """Add each row's ``fold``, and its out-of-fold ``probabilities`` and ``predicted`` class.

    Folds are assigned by hashing the features, so duplicate rows cannot leak across folds. All fits
    share one cached training set. The result scans `df` once per fold and needs no shuffle. Raises
    `NothingToFit` if fewer than two folds are non-empty.
    """
    if num_folds < 2:
        raise ValueError("cross-fitting needs at least two folds")
    with problem.examples(df) as examples_df:
        fold_col = _assign_fold(vector_to_array("features"), num_folds, seed)
        fold_ids = sorted(
            fold_id for (fold_id,) in examples_df.select(fold_col).distinct().collect()
        )
        if len(fold_ids) < 2:
            raise NothingToFit("all rows fall into one fold")

        def fit_excluding_fold(fold_id: int) -> Transformer:
            return classifier.copy().fit(examples_df.filter(fold_col != fold_id))

        with ThreadPoolExecutor(PARALLEL_FITS) as pool:
            models = dict(zip(fold_ids, pool.map(fit_excluding_fold, fold_ids)))
    assigned_df = df.withColumn("fold", _assign_fold(problem.features, num_folds, seed))
    fold_dfs = [
        problem.classify(model, assigned_df.filter(F.col("fold") == i))
        for i, model in models.items()
    ]
    return reduce(DataFrame.union, fold_dfs)
