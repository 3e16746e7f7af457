"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame functions.

Points have a ``group`` and coordinates ``x0``, ``x1``, ... A model holds the group's centre ``m_i``
and the Cholesky factor ``l_i_j`` of its covariance matrix. The identity is added to every
covariance matrix so that a near-constant coordinate does not make it singular. Coordinates should
therefore be scaled so that one unit is the smallest meaningful difference.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.llm.frames import join_lookup, checkpoint_and_release_shuffles

_BINS_PER_LOG_DISTANCE = 64
_RANDOM_STARTS = 8
_TRIAL_STEPS = 2
_MIN_IMPROVEMENT = 1e-3
_REWEIGHTING_QUANTILE = 0.975


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF by recurrence, two degrees of freedom at a time."""
    half, odd = value / 2, dof % 2
    probability = math.erf(math.sqrt(half)) if odd else 1.0
    for k in range(odd, dof, 2):
        probability -= half ** (k / 2) * math.exp(-half) / math.gamma(k / 2 + 1)
    return probability


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return low


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the covariance correction for using only the innermost fraction of a normal sample."""
    return fraction / chi_square_cdf(
        chi_square_quantile(fraction, dimensions), dimensions + 2
    )


@dataclass(frozen=True)
class CovarianceModels:
    """A checkpointed table of models, with its row count and number of dimensions."""

    table: DataFrame
    length: int
    dimensions: int

    def with_distance(self, points: DataFrame) -> DataFrame:
        """Join each point to its group's models, and add the squared Mahalanobis ``distance``."""
        axes = range(self.dimensions)
        whitened = [
            f"(x{i} - m_{i}{''.join(f' - l_{i}_{k} * z{k}' for k in range(i))}) / l_{i}_{i} AS z{i}"
            for i in axes
        ]
        distance = " + ".join(f"z{i} * z{i}" for i in axes)
        joined = join_lookup(points, self.table, "group", self.length)
        return joined.selectExpr("*", *whitened, f"{distance} AS distance")


def fit_mcd(
    points: DataFrame, dimensions: int, support: float = 0.75
) -> CovarianceModels:
    """Fit a reweighted MCD model on the most concentrated ``support`` fraction of each group.

    Implements FAST-MCD (Rousseeuw and Van Driessen 1999). Concentration steps start from the
    group's median and from small random subsets, and the best trial is iterated until all
    determinants converge. The result is refitted once on its inliers.
    Every step scans all points and aggregates them map-side.
    """
    if not 0.5 <= support < 1:
        raise ValueError(f"support must lie from 0.5 to below 1, not {support}")
    median_models = _init_median_models(points, dimensions)
    random_models = _init_random_models(points, dimensions)
    initial_models = checkpoint_and_release_shuffles(
        median_models.unionByName(random_models)
    )
    trials = CovarianceModels(initial_models, initial_models.count(), dimensions)
    for _ in range(_TRIAL_STEPS):
        trials = _run_concentration_step(points, trials, support)
    best_trial = F.min_by(F.struct("*"), F.struct("log_determinant", "start"))
    table = (
        trials.table.groupBy("group").agg(best_trial.alias("model")).select("model.*")
    )
    raw_models = CovarianceModels(
        checkpoint_and_release_shuffles(table),
        trials.length // (_RANDOM_STARTS + 1),
        dimensions,
    )
    while not raw_models.table.where(
        F.col("before") - F.col("log_determinant") > _MIN_IMPROVEMENT
    ).isEmpty():
        raw_models = _run_concentration_step(points, raw_models, support)
    inliers = raw_models.with_distance(points).where(
        F.col("distance") <= chi_square_quantile(_REWEIGHTING_QUANTILE, dimensions)
    )
    moments = inliers.groupBy("group").agg(*_moment_aggregates(dimensions))
    refitted = _cholesky_factorise(moments, dimensions, _REWEIGHTING_QUANTILE)
    return CovarianceModels(
        checkpoint_and_release_shuffles(refitted), raw_models.length, dimensions
    )


def _lower_triangle(dimensions: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dimensions) for j in range(i + 1)]


def _moment_terms(dimensions: int) -> dict[str, str]:
    """Return the SQL expressions whose means are the first and second moments."""
    products = {f"p_{i}_{j}": f"x{i} * x{j}" for i, j in _lower_triangle(dimensions)}
    return {f"m_{i}": f"x{i}" for i in range(dimensions)} | products


def _moment_aggregates(dimensions: int) -> list[Column]:
    return [
        F.expr(f"avg({term}) AS {name}")
        for name, term in _moment_terms(dimensions).items()
    ]


def _init_median_models(points: DataFrame, dimensions: int) -> DataFrame:
    """Initialise a model with identity covariance at each group's median."""
    medians = [
        F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"m_{i}")
        for i in range(dimensions)
    ]
    identity = [
        f"double({int(i == j)}) AS l_{i}_{j}" for i, j in _lower_triangle(dimensions)
    ]
    centres = points.groupBy("group").agg(*medians)
    return centres.selectExpr("*", "0 AS start", *identity, "0D AS log_determinant")


def _init_random_models(points: DataFrame, dimensions: int) -> DataFrame:
    """Initialise models from minimal hash-sampled subsets, so that some are likely outlier-free."""
    axes = [f"x{i}" for i in range(dimensions)]

    def sample_point_sql(slot: int) -> str:
        hash_sql = f"xxhash64(start, {slot}, {', '.join(axes)})"
        return f"struct({', '.join(f'min_by({axis}, {hash_sql}) AS {axis}' for axis in axes)})"

    subset = F.expr(f"array({', '.join(map(sample_point_sql, range(dimensions + 1)))})")
    moments = (
        points.withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.lit(_RANDOM_STARTS)))
        )
        .groupBy("group", "start")
        .agg(subset.alias("subset"))
        .select("group", "start", F.inline("subset"))
        .groupBy("group", "start")
        .agg(*_moment_aggregates(dimensions))
    )
    return _cholesky_factorise(moments, dimensions, _REWEIGHTING_QUANTILE)


def _run_concentration_step(
    points: DataFrame, models: CovarianceModels, support: float
) -> CovarianceModels:
    """Refit each model on the points nearest to it.

    Points are aggregated into narrow distance bins instead of being ranked, so a task handles only
    a few hundred rows per model. The bin at the support cutoff gets partial weight.
    """
    dimensions = models.dimensions
    terms = _moment_terms(models.dimensions)
    distance_bin = F.floor(F.log1p("distance") * _BINS_PER_LOG_DISTANCE).alias("bin")
    bins = (
        models.with_distance(points)
        .groupBy(
            "group", "start", F.col("log_determinant").alias("before"), distance_bin
        )
        .agg(F.count("*").alias("rows"), *_moment_aggregates(dimensions))
    )
    model_window = Window.partitionBy("group", "start")
    preceding_rows = F.sum("rows").over(model_window.orderBy("bin")) - F.col("rows")
    support_size = F.ceil(support * F.sum("rows").over(model_window))
    moments = (
        bins.withColumn("taken", F.least("rows", support_size - preceding_rows))
        .where(F.col("taken") > 0)
        .groupBy("group", "start", "before")
        .agg(*(F.expr(f"sum(taken * {name}) / sum(taken) AS {name}") for name in terms))
    )
    return CovarianceModels(
        checkpoint_and_release_shuffles(
            _cholesky_factorise(moments, dimensions, support)
        ),
        models.length,
        dimensions,
    )


def _cholesky_factorise(
    moments: DataFrame, dimensions: int, fraction: float
) -> DataFrame:
    """Replace the second moments with the covariance's Cholesky factor and log determinant."""
    scale = _consistency_factor(fraction, dimensions)
    entries = []
    for i, j in _lower_triangle(dimensions):
        cross_terms = "".join(f" - l_{i}_{k} * l_{j}_{k}" for k in range(j))
        residual = f"{scale}D * (p_{i}_{j} - m_{i} * m_{j}){cross_terms}"
        entry = f"sqrt(1 + {residual})" if i == j else f"({residual}) / l_{j}_{j}"
        entries.append(f"{entry} AS l_{i}_{j}")
    log_determinant = " + ".join(f"2 * ln(l_{i}_{i})" for i in range(dimensions))
    return moments.selectExpr(
        "*", *entries, f"{log_determinant} AS log_determinant"
    ).drop(*(f"p_{i}_{j}" for i, j in _lower_triangle(dimensions)))
