"""A fitted logistic regression model and its lineage metadata."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from txnlake.errors import MalformedModelError
from txnlake.ml.features import FeatureEncoding, FeatureSpec


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with one weight per element of the encoded feature vector.

    `dt` is the training date, if the model was trained on a single day. `objective` is the final
    objective value: the summed log loss times the fit's strength, plus half the sum of the squared
    weights.
    """

    encoding: FeatureEncoding
    intercept: float
    weights: tuple[float, ...]
    training_rows: int
    iterations: int
    objective: float
    trained_at: str
    dt: str | None = None

    @property
    def spec(self) -> FeatureSpec:
        return self.encoding.spec

    def terms(self) -> list[tuple[str, float, float]]:
        """Return the name, divisor and weight of each term, starting with the intercept."""
        numeric_divisors = self.encoding.divisors
        divisors = numeric_divisors + (1.0,) * (
            len(self.weights) - len(numeric_divisors)
        )
        intercept_term = ("intercept", 1.0, self.intercept)
        return [intercept_term, *zip(self.encoding.terms, divisors, self.weights)]

    def lineage(self) -> dict:
        """Return the training timestamp and date, feature columns and label definition."""
        return {
            "trained_at": self.trained_at,
            "dt": self.dt,
            "threshold_amount": self.spec.threshold,
            "feature_columns": {
                "numeric": list(self.spec.numeric),
                "categorical": list(self.spec.categorical),
            },
            "label_column": self.spec.label,
        }

    def to_json(self) -> str:
        document = {
            "lineage": self.lineage(),
            "training_rows": self.training_rows,
            "iterations": self.iterations,
            "objective": self.objective,
            "divisors": self.encoding.divisors,
            "categories": self.encoding.categories,
            "intercept": self.intercept,
            "weights": self.weights,
        }
        return json.dumps(document, indent=2) + "\n"

    @classmethod
    def from_json(cls, text: str) -> LogisticModel:
        """Deserialize the output of `to_json`. Raises `MalformedModelError` on invalid input."""
        try:
            document = json.loads(text)
            lineage = document["lineage"]
            spec = FeatureSpec(
                tuple(lineage["feature_columns"]["numeric"]),
                tuple(lineage["feature_columns"]["categorical"]),
                float(lineage["threshold_amount"]),
                lineage["label_column"],
            )
            divisors = tuple(map(float, document["divisors"]))
            model = cls(
                FeatureEncoding(
                    spec, divisors, tuple(map(tuple, document["categories"]))
                ),
                float(document["intercept"]),
                tuple(map(float, document["weights"])),
                int(document["training_rows"]),
                int(document["iterations"]),
                float(document["objective"]),
                lineage["trained_at"],
                lineage["dt"],
            )
        except (KeyError, TypeError, ValueError) as error:
            raise MalformedModelError(
                f"the saved model can't be read: {error!r}"
            ) from error
        if not model._is_consistent():
            raise MalformedModelError(
                "the saved model's weights don't match its features"
            )
        return model

    def _is_consistent(self) -> bool:
        return (
            len(self.encoding.divisors) == len(self.spec.numeric)
            and len(self.encoding.categories) == len(self.spec.categorical)
            and len(self.weights) == self.encoding.width
            and all(divisor > 0 for divisor in self.encoding.divisors)
            and all(map(math.isfinite, (self.intercept, *self.weights)))
        )
