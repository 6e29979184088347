"""The standard candidate models, in evaluation order."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from wearline.models.base import Candidate
from wearline.models.boosting import AdaBoost, GradientBoosting
from wearline.models.forest import Forest
from wearline.models.kernel import SupportVector
from wearline.models.linear import Linear
from wearline.models.neighbours import Neighbours
from wearline.workflow import REGRESSION, TIME_SERIES

LINEAR = Linear("linear")
RIDGE = Linear("ridge", ridge=1.0)
LASSO = Linear("lasso", l1=1.0)
ELASTIC_NET = Linear("elastic_net", l1=0.5, l2=0.5)
TREE = Forest("tree", n_trees=1, max_depth=14, bootstrap=False)
FOREST = Forest("forest", n_trees=100)
GBT = GradientBoosting("gbt", n_trees=100, depth=3, rate=0.1)
ADABOOST = AdaBoost("adaboost", n_trees=50, depth=3)
BAGGING = Forest("bagging", n_trees=10, max_depth=12, seed=43)
SVR = SupportVector("svr", cost=1.0, epsilon=0.1)
KNN = Neighbours("knn", k=5)
BOOST_DEPTHWISE = GradientBoosting("boost_depthwise", n_trees=100, depth=6, rate=0.3)
BOOST_HISTOGRAM = GradientBoosting(
    "boost_histogram", n_trees=100, depth=5, rate=0.1, min_leaf_rows=20
)
BOOST_SLOW = GradientBoosting(
    "boost_slow", n_trees=1000, depth=6, rate=0.05, patience=20
)

LINEAR_CANDIDATES = (LINEAR, RIDGE, LASSO, ELASTIC_NET)
TREE_CANDIDATES = (TREE, FOREST, GBT, ADABOOST, BAGGING)
BOOSTED_CANDIDATES = (BOOST_DEPTHWISE, BOOST_HISTOGRAM, BOOST_SLOW)


def standard_candidates(
    ensemble_sizes: Mapping[str, int] | None = None,
) -> dict[str, tuple[Candidate, ...]]:
    """Return the candidates for each model type. ``ensemble_sizes`` overrides ``n_trees`` by candidate name."""
    sizes = ensemble_sizes or {}
    if unknown := set(sizes) - {
        candidate.name for candidate in (*TREE_CANDIDATES, *BOOSTED_CANDIDATES)
    }:
        raise ValueError(f"These are not tree ensembles: {sorted(unknown)}.")
    trees, boosted = (
        tuple(
            replace(candidate, n_trees=sizes.get(candidate.name, candidate.n_trees))
            for candidate in candidates
        )
        for candidates in (TREE_CANDIDATES, BOOSTED_CANDIDATES)
    )
    return {REGRESSION: (*LINEAR_CANDIDATES, *trees, SVR, KNN), TIME_SERIES: boosted}
