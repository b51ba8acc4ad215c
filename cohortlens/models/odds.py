"""Adjusted odds ratios of going overdue for each policy, channel and attribute value."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.measures import BADS, CLIENTS
from cohortlens.models.kernels import logistic_curvature, logistic_derivatives
from cohortlens.models.levels import LevelArrays
from cohortlens.operators.aggregate import summarize
from cohortlens.operators.breakdown import explode_variants
from cohortlens.operators.prepare import fill_missing_policy, filter_known_outcome
from cohortlens.plans.base import load_base
from cohortlens.portfolio import ATTRIBUTES, CHANNEL, POLICY, SEGMENT
from cohortlens.sources.readers import Source, create_literal_df
from cohortlens.sources.workspace import checkpointed

FACTORS = (SEGMENT, POLICY, CHANNEL, *ATTRIBUTES)

# The fit has converged when no coefficient's absolute gradient per account exceeds this.
TOLERANCE = 1e-12
MAX_ITERATIONS = 100

# The preconditioner uses a dense Hessian block for up to this many of the most frequent levels.
_MAX_DENSE_LEVELS = 1_000

_SCHEMA = (
    "factor string, factor_value string, cl bigint, bads bigint, odds_ratio double"
)


def adjusted_risk_odds(spark: SparkSession, source: Source) -> DataFrame:
    """Compute odds ratios from a logistic regression on all factors, with a unit ridge penalty.

    Every level has its own coefficient; the penalty, which excludes the intercept, makes the
    solution unique. Accounts with identical factor values are aggregated into one weighted cell.
    Each Newton step is solved by conjugate gradients in passes over the cells. Raises
    ``RuntimeError`` if the fit does not converge.
    """
    base = load_base(spark, source, policy=True, channel=True)
    cells = checkpointed(
        summarize(
            fill_missing_policy(filter_known_outcome(base)), FACTORS, [CLIENTS, BADS]
        )
    )
    factor_exprs = {"intercept": "''"} | {factor: factor for factor in FACTORS}
    level_exprs = [
        (i, f"'{f}'", v, f"xxhash64({i}, {v})")
        for i, (f, v) in enumerate(factor_exprs.items())
    ]
    columns = ["place", "factor", "factor_value", "level"]
    level_counts = checkpointed(
        explode_variants(cells, columns, level_exprs)
        .groupBy(*columns)
        .agg(F.sum("cl").alias("cl"), F.sum("bads").alias("bads"))
    )
    levels = LevelArrays(level_counts, "place", "cl", "bads")
    if levels["bads"].sum() in (0, levels["cl"].sum()):
        return create_literal_df(spark, _SCHEMA, [])

    design = cells.selectExpr(
        "cl",
        "bads",
        f"array({', '.join(exprs[-1] for exprs in level_exprs)}) AS levels",
    )
    odds_ratios = levels.table(
        "odds_ratio", np.exp(_LogisticRegression(design, levels).fit())
    )
    return level_counts.join(odds_ratios, "level").drop("level", "place")


class _LogisticRegression:
    def __init__(self, design: DataFrame, levels: LevelArrays) -> None:
        self.design, self.levels = design, levels
        self.penalty = (levels["place"] > 0).astype(float)
        self.common = np.argsort(-levels["cl"], kind="stable")[:_MAX_DENSE_LEVELS]

    def fit(self) -> np.ndarray:
        total = self.levels["cl"].sum()
        bads = self.levels["bads"].sum()
        best_coefficients = (1 - self.penalty) * math.log(bads / (total - bads))
        step = np.zeros_like(best_coefficients)
        best_loss = math.inf
        for _ in range(MAX_ITERATIONS):
            candidate = self._centred(best_coefficients - step)
            loss, gradient, diagonal, block = self._derivatives(candidate)
            if self._steepest(gradient) <= TOLERANCE:
                return candidate
            if loss > best_loss * (1 + 1e-12):
                step /= 2
            else:
                best_coefficients, best_loss = candidate, loss
                step = self._newton_step(candidate, gradient, diagonal, block)
        raise RuntimeError(f"the odds did not converge in {MAX_ITERATIONS} steps")

    def _steepest(self, gradient: np.ndarray) -> float:
        return np.abs(gradient / self.levels["cl"]).max()

    def _centred(self, coefficients: np.ndarray) -> np.ndarray:
        """Move each factor's mean coefficient into the intercept; only the penalty is affected."""
        factor_indices = self.levels["place"]
        means = np.bincount(factor_indices, coefficients) / np.bincount(factor_indices)
        return np.where(
            factor_indices > 0, coefficients - means[factor_indices], means.sum()
        )

    def _derivatives(
        self, at: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """Return the penalized loss, gradient, Hessian diagonal and dense Hessian block."""
        num_levels, block_size = len(at), len(self.common)
        kernel = partial(logistic_derivatives, at=at, common=self.common)
        sums = self.levels.add_up(
            self.design, kernel, 1 + 2 * num_levels + block_size**2
        )
        loss, gradient, diagonal, block = np.split(
            sums, [1, 1 + num_levels, 1 + 2 * num_levels]
        )
        return (
            loss[0] + self.penalty @ at**2 / 2,
            gradient + self.penalty * at,
            diagonal + self.penalty,
            block.reshape(block_size, block_size) + np.diag(self.penalty[self.common]),
        )

    def _newton_step(
        self,
        at: np.ndarray,
        gradient: np.ndarray,
        diagonal: np.ndarray,
        block: np.ndarray,
    ) -> np.ndarray:
        """Solve for the Newton step by preconditioned conjugate gradients, to a 1% residual."""
        step = np.zeros_like(at)
        direction = np.zeros_like(at)
        residual = gradient
        prev_rho = 1.0
        for _ in range(MAX_ITERATIONS):
            preconditioned = residual / diagonal
            preconditioned[self.common] = np.linalg.solve(block, residual[self.common])
            rho = residual @ preconditioned
            direction = preconditioned + rho / prev_rho * direction
            prev_rho = rho
            kernel = partial(logistic_curvature, at=at, along=direction)
            hessian_product = (
                self.levels.add_up(self.design.drop("bads"), kernel)
                + self.penalty * direction
            )
            step_size = rho / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            if self._steepest(residual) <= self._steepest(gradient) / 100:
                break
        return step
