"""Normal-behaviour regressors, fitted fleet-wide or per machine, and model selection among them."""

from wearline.models.base import Candidate, Models, Task
from wearline.models.baselines import MachineMeanModels, QuadraticModels
from wearline.models.estimators import EstimatorModels
from wearline.models.linear import LinearModels

__all__ = [
    "Candidate",
    "EstimatorModels",
    "LinearModels",
    "MachineMeanModels",
    "Models",
    "QuadraticModels",
    "Task",
]
