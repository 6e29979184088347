import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import load_valid_rows
from wearline.models.regions import find_nearest_neighbours
from wearline.queries import regressors
from wearline.schema import RIG_SENSORS


def brute_force_knn(points, queries, k):
    distances = sum(
        (queries[:, [axis]] - points[:, axis]) ** 2 for axis in range(points.shape[1])
    )
    indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(distances, indices, axis=1), indices


@settings(deadline=None, max_examples=40)
@given(
    st.integers(1, 2000),
    st.integers(1, 5),
    st.sampled_from([1, 3, 1000]),
    st.integers(1, 7),
)
def test_local_knn_matches_brute_force_including_ties(n_points, n_dims, n_values, k):
    rng = np.random.default_rng(n_points)
    points = rng.integers(0, n_values, (n_points, n_dims)) / 10
    queries = rng.integers(-n_values, 2 * n_values, (200, n_dims)) / 10
    np.testing.assert_array_equal(
        find_nearest_neighbours(points, queries, k), brute_force_knn(points, queries, k)
    )


def test_approximate_knn_has_high_recall(spark, fleet, cut_finely):
    rows = load_valid_rows(fleet, "rig_history").set_index("reading_id")
    features = rows[[name for name in RIG_SENSORS if name != "flow"]]
    true_distances, _ = brute_force_knn(
        features[~rows.is_test].to_numpy(), features[rows.is_test].to_numpy(), 5
    )
    result = (
        regressors.fit_knn_approximate(spark, fleet)
        .toPandas()
        .sort_values(["reading_id", "neighbour_rank"])
    )
    deltas = (
        features.loc[result.reading_id].to_numpy()
        - features.loc[result.neighbour_id].to_numpy()
    )
    distances = result.distance.to_numpy().reshape(-1, 5)

    assert (
        not result.duplicated(["reading_id", "neighbour_id"]).any()
        and not rows.is_test[result.neighbour_id].any()
    )
    assert result.distance.to_numpy() == pytest.approx(np.linalg.norm(deltas, axis=1))
    flows = rows.flow[result.neighbour_id].to_numpy().reshape(-1, 5)
    assert result.predicted[::5].to_numpy() == pytest.approx(flows.mean(axis=1))
    assert (np.diff(distances) >= 0).all()
    assert np.mean(distances <= np.sqrt(true_distances[:, -1:]) + 1e-9) > 0.97
