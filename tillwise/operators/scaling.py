"""Log transform, standardisation and PCA of the RFM features used to compare customers."""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    lit,
    log1p,
    stddev_pop,
    when,
)

from tillwise.operators.rfm import FEATURES

LOGS = ("log_recency", "log_frequency", "log_monetary")
AXES = ("z_recency", "z_frequency", "z_monetary")

# Customers with a null or negative feature are excluded from the log transform.
IS_SCALABLE = " AND ".join(f"{feature} >= 0" for feature in FEATURES)


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of ``ln(1 + x)`` for each feature."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, rfm: DataFrame) -> "Scaling":
        # Merging partial moments introduces floating-point error, so detect constant features by comparing min and max.
        means, deviations = (
            log_features(rfm)
            .agg(
                array(*(coalesce(avg(name), lit(0.0)) for name in LOGS)),
                array(
                    *(
                        when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(0.0)
                        for name in LOGS
                    )
                ),
            )
            .first()
        )
        return cls(tuple(means), tuple(deviations))

    def expressions(self) -> list[str]:
        """Return SQL expressions for the standardised ``AXES`` columns. A constant feature scales to 0."""
        return [
            (
                f"(log1p({feature}) - {mean!r}D) / {stddev!r}D AS {axis}"
                if stddev
                else f"0D AS {axis}"
            )
            for feature, axis, mean, stddev in zip(
                FEATURES, AXES, self.means, self.deviations, strict=True
            )
        ]

    def transform(self, rfm: DataFrame) -> DataFrame:
        """Filter to customers with valid features and add the standardised ``AXES`` columns."""
        return rfm.where(IS_SCALABLE).selectExpr("*", *self.expressions())


@dataclass(frozen=True)
class PrincipalAxis:
    loadings: tuple[float, ...]
    explained_share: float


def log_features(rfm: DataFrame) -> DataFrame:
    """Filter to customers with valid features and add ``ln(1 + x)`` of each feature as the ``LOGS`` columns."""
    return rfm.where(IS_SCALABLE).withColumns(
        dict(zip(LOGS, map(log1p, FEATURES), strict=True))
    )


def filter_unscalable(rfm: DataFrame) -> DataFrame:
    """Return the customers excluded from scaling because of a null or negative feature."""
    return rfm.where(f"({IS_SCALABLE}) IS NOT TRUE")


def principal_axes(points: DataFrame, num_components: int = 2) -> list[PrincipalAxis]:
    """Compute the top principal axes from a single-pass covariance matrix. Each axis's largest loading is positive."""
    covariances = points.agg(
        array(*(covar_pop(*pair) for pair in product(AXES, AXES)))
    ).first()[0]
    cov_matrix = np.reshape(
        [covariance or 0.0 for covariance in covariances], (len(AXES), len(AXES))
    )
    eigenvalues, eigenvectors = np.linalg.eigh(cov_matrix)
    axes = []
    for index in np.argsort(-eigenvalues, kind="stable")[:num_components]:
        vector = eigenvectors[:, index]
        sign = np.sign(vector[np.abs(vector).round(12).argmax()])
        variance_ratio = (
            max(eigenvalues[index], 0.0) / cov_matrix.trace()
            if cov_matrix.trace()
            else 0.0
        )
        axes.append(
            PrincipalAxis(tuple((sign * vector).tolist()), float(variance_ratio))
        )
    return axes


def project(points: DataFrame, axes: list[PrincipalAxis]) -> DataFrame:
    """Project each point onto the principal axes, adding columns ``pca1``, ``pca2`` and so on."""
    return points.withColumns(
        {
            f"pca{index}": sum(
                col(name) * loading
                for name, loading in zip(AXES, axis.loadings, strict=True)
            )
            for index, axis in enumerate(axes, start=1)
        }
    )
