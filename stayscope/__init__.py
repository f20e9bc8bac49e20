"""Customer-churn analytics on Spark: export ingestion, training, scoring, SLO evaluation and drift monitoring."""

from stayscope.model import Model
from stayscope.session import get_session
from stayscope.spec import CHURN, FeatureSpec, Field

__all__ = ["CHURN", "FeatureSpec", "Field", "Model", "get_session"]
