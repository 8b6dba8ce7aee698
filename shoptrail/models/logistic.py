"""Logistic regression on a small set of numeric feature columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.storage.scratch import materialize_with_aggregate

_REGULARIZATION = 1e-3


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression trained with MLlib and scored as a native column expression."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], label: str
    ) -> LogisticModel:
        """Fit on the boolean ``label``. The model is intercept-only unless both classes occur."""
        train_df, (total, positives) = materialize_with_aggregate(
            examples.select(label, *features), F.struct(F.count("*"), F.count_if(label))
        )
        if positives in (0, total):
            return cls(math.log((positives + 1) / (total - positives + 1)), {})
        vector = array_to_vector(F.array(*features).cast("array<double>"))
        model = LogisticRegression(regParam=_REGULARIZATION).fit(
            train_df.select(
                vector.alias("features"), F.col(label).cast("double").alias("label")
            )
        )
        # Round for reproducibility: the last digits depend on task completion order.
        intercept, *weights = (
            round(float(w), 6) for w in (model.intercept, *model.coefficients)
        )
        return cls(intercept, dict(zip(features, weights)))

    def probability(self) -> Column:
        """Return the positive-class probability computed from the feature columns."""
        terms = (weight * F.col(name) for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
