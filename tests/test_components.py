"""Check PCA results against a NumPy singular value decomposition of the training set."""

import numpy as np
import pytest

from tests.helpers import read_features_with_split
from tracksieve.operators.components import Components
from tracksieve.queries.features import pca_loadings, pca_project, pca_scree
from tracksieve.schema import FEATURES, SCALED_FEATURES
from tracksieve.session import create_small_dataframe
from tracksieve.sources.tables import read_features


@pytest.fixture(scope="module")
def decomposed(odd):
    tracks_pdf = read_features_with_split(odd)
    train = tracks_pdf.query("split_name == 'train'")[list(SCALED_FEATURES)].to_numpy()
    _, singular_values, axes = np.linalg.svd(
        train - train.mean(axis=0), full_matrices=False
    )
    axes = np.array([axis * np.sign(max(axis, key=abs)) for axis in axes[:8]])
    scores = (
        tracks_pdf[list(SCALED_FEATURES)].to_numpy() - train.mean(axis=0)
    ) @ axes.T
    return singular_values**2 / (len(train) - 1), axes, scores


def test_scree(spark, odd, decomposed):
    variances, _, _ = decomposed
    scree_pdf = pca_scree(spark, odd).toPandas().sort_values("component_no")
    assert list(scree_pdf.component_no) == list(range(1, 9))
    np.testing.assert_allclose(scree_pdf.explained_variance, variances[:8])
    np.testing.assert_allclose(
        scree_pdf.variance_ratio, variances[:8] / variances.sum()
    )
    np.testing.assert_allclose(
        scree_pdf.cumulative_ratio, variances[:8].cumsum() / variances.sum()
    )


def test_loadings(spark, odd, decomposed):
    _, axes, _ = decomposed
    loadings_pdf = pca_loadings(spark, odd).toPandas()
    loading_matrix = loadings_pdf.pivot(
        index="component_no", columns="feature", values="loading"
    )
    np.testing.assert_allclose(loading_matrix[list(FEATURES)], axes, atol=1e-9)


def test_projection(spark, odd, decomposed):
    _, _, scores = decomposed
    tracks_pdf = read_features_with_split(odd)
    projected_pdf = (
        pca_project(spark, odd)
        .toPandas()
        .set_index("track_id")
        .loc[tracks_pdf.track_id]
    )
    assert list(projected_pdf.split_name) == list(tracks_pdf.split_name)
    np.testing.assert_allclose(projected_pdf.filter(like="pc"), scores, atol=1e-9)


@pytest.mark.parametrize("query", [pca_scree, pca_loadings, pca_project])
def test_zero_variance_returns_empty_result(spark, odd, single, query):
    result_df = query(spark, single)
    assert result_df.isEmpty()
    assert result_df.dtypes == query(spark, odd).dtypes


def test_fit_is_numerically_stable_with_large_offset(spark):
    df = create_small_dataframe(
        spark, [(1e9 + n, 0.1) for n in range(5)], "x double, y double"
    )
    components = Components.fit(df, ["x", "y"], 2)
    assert components.variances == [2.5, 0.0]
    assert components.means == [1e9 + 2, 0.1]


def test_fit_rejects_more_components_than_features(spark, odd):
    with pytest.raises(ValueError, match="12 components of 11"):
        Components.fit(read_features(spark, odd), SCALED_FEATURES, 12)
