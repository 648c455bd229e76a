import numpy as np
import pytest
from numpy.testing import assert_allclose

from rxcadence.models.reduction import PrincipalComponents
from rxcadence.plans import training, training_sql
from rxcadence.sources.tables import create_small_df
from tests.comparing import run_sql

SORT_KEYS = [("line_id", "ascending"), ("match_no", "ascending")]


@pytest.fixture(scope="module")
def by_numpy(rough_dir):
    """Return the standardized matrix, plus variance ratios and signed loadings from its NumPy SVD."""
    table = run_sql(training_sql.STANDARDIZED_VECTORS_SQL, rough_dir).sort_by(SORT_KEYS)
    matrix = np.array(table["features"].to_pylist())
    _, singular_values, loadings = np.linalg.svd(matrix, full_matrices=False)
    ratios = singular_values**2 / np.sum(singular_values**2)
    n_components = np.argmax(ratios.cumsum() > 0.95) + 1
    signs = [
        np.sign(row[np.abs(row).round(9).argmax()]) for row in loadings[:n_components]
    ]
    return (
        matrix,
        ratios[:n_components],
        loadings[:n_components] * np.array(signs)[:, None],
    )


def test_explained_variance_and_saved_components_match_numpy(
    spark, rough_dir, by_numpy, tmp_path
):
    _, ratios, loadings = by_numpy
    actual = training.pca_variance(
        spark, rough_dir, output_dir=str(tmp_path)
    ).toPandas()
    assert actual.component.tolist() == list(range(1, len(ratios) + 1))
    assert_allclose(actual.explained_variance_ratio, ratios, atol=1e-10)
    assert_allclose(actual.cumulative_ratio, ratios.cumsum(), atol=1e-10)
    assert_allclose(
        PrincipalComponents.load(spark, str(tmp_path)).loadings, loadings, atol=1e-8
    )


def test_pca_scores_match_numpy(spark, rough_dir, by_numpy):
    matrix, _, loadings = by_numpy
    actual = training.pca_project(spark, rough_dir).toArrow().sort_by(SORT_KEYS)
    assert_allclose(actual["scores"].to_pylist(), matrix @ loadings.T, atol=1e-7)


def test_top_loadings_match_numpy(spark, rough_dir, by_numpy):
    loadings_df = training.pca_top_loadings(spark, rough_dir).orderBy(
        "component", "loading_rank"
    )
    weights = loadings_df.toPandas().weight.to_numpy().reshape(10, 5)
    assert_allclose(
        np.abs(weights), -np.sort(-np.abs(by_numpy[2][:10]))[:, :5], atol=1e-8
    )
    assert (weights[:, 0] > 0).all()


@pytest.mark.parametrize("rows", [[], [(1.0, 2.0)], [(0.1 + 0.2, 5.0), (0.3, 5.0)]])
def test_constant_features_have_no_components(spark, rows):
    df = create_small_df(spark, rows, "a double, b double")
    components = PrincipalComponents.fit(df, ["a", "b"]).explaining(0.95)
    assert components.variance_table(spark).count() == 0
    assert [row.scores for row in components.with_scores(df).collect()] == [[]] * len(
        rows
    )


def test_first_feature_determines_sign_when_loadings_tie(spark):
    rows = [(x, -x, 4.0) for x in (1.0, 2.0, 7.0)]
    df = create_small_df(spark, rows, "a double, b double, c double")
    components = PrincipalComponents.fit(df, ["a", "b", "c"]).explaining(0.95)
    assert_allclose(components.loadings, [[0.5**0.5, -(0.5**0.5), 0]], atol=1e-12)
