"""Covariance, correlation and principal component analysis (PCA).

A single aggregation computes per-feature sums and pairwise cross products. Only these aggregates
are collected to the driver, where the feature-by-feature covariance matrix is eigendecomposed.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksieve.functions.sql_text import double, quoted, text
from tracksieve.rules import NUM_COMPONENTS
from tracksieve.schema import feature_name
from tracksieve.session import create_small_dataframe

# Quantize this many leading components into 2 ** _GRID_BITS bins each; the cell ID fits in a long.
_GRID_AXES = 15
_GRID_BITS = 4
# Components with an explained variance ratio below this are treated as floating-point noise.
_NOISE_TOLERANCE = 1e-9


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))


def _compute_cross_products(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with ``n``, ``origin``, and the shifted ``sums`` and pairwise ``products``.

    Values are shifted by ``origin``, which is one of the input rows. That keeps the sums numerically
    stable for data far from zero, and makes them exactly 0 for a constant column.
    """
    values = df.selectExpr(
        *(f"double({quoted(name)}) AS x{i}" for i, name in enumerate(columns))
    )
    values = values.dropna()
    origin = [double(value) for value in values.first() or [0] * len(columns)]
    shifted = values.selectExpr(
        *(f"x{i} - {value} AS x{i}" for i, value in enumerate(origin))
    )
    sums = (f"sum(x{i})" for i in range(len(columns)))
    products = (f"sum(x{i} * x{j})" for i, j in _upper_triangle_indices(len(columns)))
    return shifted.selectExpr(
        "count(*) AS n",
        f"array({', '.join(origin)}) AS origin",
        f"array({', '.join(sums)}) AS sums",
        f"array({', '.join(products)}) AS products",
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation of each column pair, or null if either column is constant."""
    columns = sorted(columns, key=feature_name)
    names = ", ".join(text(feature_name(name)) for name in columns)
    pair_index = {
        pair: index for index, pair in enumerate(_upper_triangle_indices(len(columns)))
    }
    pairs = ", ".join(
        f"struct({a}, {b}, {pair_index[a, a]}, {pair_index[b, b]}, {pair_index[a, b]})"
        for a, b in combinations(range(len(columns)), 2)
    )
    return (
        _compute_cross_products(df, columns)
        .selectExpr("*", f"inline(array({pairs})) AS (a, b, aa, bb, ab)")
        .selectExpr(
            f"array({names})[a] AS variable_a",
            f"array({names})[b] AS variable_b",
            *(
                f"products[{i}{j}] - try_divide(sums[{i}] * sums[{j}], n) AS {i}{j}"
                for i, j in ("aa", "bb", "ab")
            ),
        )
        .selectExpr(
            "variable_a",
            "variable_b",
            """CASE WHEN aa > 0 AND bb > 0
                    THEN greatest(-1d, least(1d, ab / sqrt(aa) / sqrt(bb))) END AS correlation""",
        )
    )


def component_names(num_components: int) -> list[str]:
    """Return the score column names for the first ``num_components`` components."""
    return [f"pc{i}" for i in range(1, num_components + 1)]


@dataclass(frozen=True)
class Components:
    """Fitted principal components in descending variance order; empty if the data had no variance."""

    columns: list[str]
    means: list[float]
    loadings: list[list[float]]
    variances: list[float]
    total_variance: float

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], num_components: int = NUM_COMPONENTS
    ) -> "Components":
        """Fit PCA on the sample covariance. Each component's largest absolute loading is made positive."""
        if not 0 < num_components <= len(columns):
            raise ValueError(
                f"cannot take {num_components} components of {len(columns)} features"
            )
        n, origin, sums, products = _compute_cross_products(df, columns).first()
        if n < 2 or not any(products):
            return cls(list(columns), [], [], [], 0.0)

        upper_triangle = np.zeros((len(columns), len(columns)))
        upper_triangle[np.triu_indices(len(columns))] = products
        covariance = (upper_triangle - np.outer(sums, sums) / n) / (n - 1)
        eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
        variances = eigenvalues[::-1].clip(min=0).tolist()
        loadings = [
            axis * np.sign(axis[np.abs(axis).argmax()])
            for axis in eigenvectors.T[::-1][:num_components]
        ]
        return cls(
            columns=list(columns),
            means=(np.array(origin) + np.array(sums) / n).tolist(),
            loadings=[axis.tolist() for axis in loadings],
            variances=variances[:num_components],
            total_variance=sum(variances),
        )

    @property
    def names(self) -> list[str]:
        """Names of the score columns added by ``project``."""
        return component_names(len(self.loadings))

    def leading(self, num_components: int) -> "Components":
        """Truncate to the first ``num_components`` components, equivalent to refitting with that many."""
        if self.loadings and not 0 < num_components <= len(self.loadings):
            raise ValueError(
                f"cannot take {num_components} of {len(self.loadings)} components"
            )
        return replace(
            self,
            loadings=self.loadings[:num_components],
            variances=self.variances[:num_components],
        )

    def project(self, df: DataFrame) -> DataFrame:
        """Add component scores, using the fitted means for centering and to impute missing values."""
        centered = {
            f"_centered{i}": F.expr(
                f"coalesce(nanvl({quoted(name)} - {double(mean)}, 0d), 0d)"
            )
            for i, (name, mean) in enumerate(zip(self.columns, self.means))
        }
        scores = {
            name: F.expr(
                " + ".join(
                    f"{x} * {double(weight)}" for x, weight in zip(centered, axis)
                )
            )
            for name, axis in zip(self.names, self.loadings)
        }
        return df.withColumns(centered).withColumns(scores).drop(*centered)

    def grid_cell(self) -> Column:
        """Return a projected row's Z-order cell ID, a sort key that clusters similar rows."""
        # With this slope the logistic function approximates the normal CDF, so bins are roughly balanced.
        scaled_axes = [
            f"{name} * {double(-1.7 / variance**0.5)}"
            for name, variance in zip(self.names, self.variances[:_GRID_AXES])
            if variance > _NOISE_TOLERANCE * self.total_variance
        ]
        num_bins = 2**_GRID_BITS
        # Lookup table that spaces out each bin index's bits for interleaving with the other axes.
        spread_bits_sql = ", ".join(
            f"{sum((bin_index >> bit & 1) << (bit * len(scaled_axes)) for bit in range(_GRID_BITS))}L"
            for bin_index in range(num_bins)
        )
        bin_sql = f"least(try_cast({num_bins} / (1 + exp(x)) AS int), {num_bins - 1})"
        interleave_sql = f"(cell, x) -> 2 * cell + array({spread_bits_sql})[{bin_sql}]"
        return F.expr(
            f"aggregate(array({', '.join(scaled_axes)}), 0L, {interleave_sql})"
        )

    def scree(self, spark: SparkSession) -> DataFrame:
        """Return each component's explained variance, variance ratio and cumulative ratio."""
        ratios = [variance / self.total_variance for variance in self.variances]
        cumulative_ratios = (min(total, 1.0) for total in accumulate(ratios))
        return create_small_dataframe(
            spark,
            zip(range(1, len(ratios) + 1), self.variances, ratios, cumulative_ratios),
            "component_no int, explained_variance double, variance_ratio double,"
            " cumulative_ratio double",
        )

    def loading_table(self, spark: SparkSession) -> DataFrame:
        """Return the loading of each feature on each component."""
        rows = (
            (component_no, feature_name(column), loading)
            for component_no, axis in enumerate(self.loadings, start=1)
            for column, loading in zip(self.columns, axis)
        )
        return create_small_dataframe(
            spark, rows, "component_no int, feature string, loading double"
        )
