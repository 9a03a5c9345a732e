"""Loss functions and evaluation metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.numeric import clip

# Probabilities are clipped to [epsilon, 1 - epsilon] to keep the loss finite.
PROBABILITY_EPSILON = 1e-7


def squared_error(actual: Column, predicted: Column) -> Column:
    error = actual - predicted
    return error * error


def log_loss(probability: Column) -> Column:
    """Return the cross-entropy loss, given the predicted probability of the true class."""
    return -F.log(clip(probability, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON))


def accuracy(label_col: str = "label", prediction_col: str = "predicted") -> Column:
    """Aggregate to the fraction of rows whose predicted class matches the label."""
    return F.avg((F.col(label_col) == F.col(prediction_col)).cast("double"))
