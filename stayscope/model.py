"""A fitted logistic regression model, small enough to embed in the query plan."""

import math
from dataclasses import dataclass

from stayscope.spec import FeatureSpec


@dataclass(frozen=True)
class Model:
    """Weights for unscaled features. `model_id` is the version number, set when the model is registered."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float
    model_id: int | None = None

    def __post_init__(self) -> None:
        if len(self.features) != len(self.weights):
            raise ValueError(
                f"{len(self.features)} features need as many weights, not {len(self.weights)}"
            )
        if not all(
            coef is not None and math.isfinite(coef) for coef in self.coefficients
        ):
            raise ValueError("A model's weights and intercept must be finite")

    @property
    def coefficients(self) -> tuple[float, ...]:
        """The weights followed by the intercept."""
        return (*self.weights, self.intercept)

    def require_features(self, spec: FeatureSpec) -> "Model":
        """Raise ValueError unless the model's features match `spec` exactly, including their order."""
        if list(self.features) != spec.names:
            raise ValueError(
                f"The model takes {list(self.features)}, but the data holds {spec.names}"
            )
        return self
