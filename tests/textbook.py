"""Naive reference implementations of statistical tests, computed on Python lists."""

import math
import statistics
from collections.abc import Sequence
from fractions import Fraction

import numpy as np

NORMAL = statistics.NormalDist()


def _zero_small_p_value(p: float) -> float:
    return 0.0 if p < 1e-12 else p


def student_t_two_tailed_p(t: float, dof: float) -> float:
    """Return the two-tailed p-value by integrating the t density with x = sqrt(dof) / tan(a)."""
    nodes, weights = np.polynomial.legendre.leggauss(400)

    def integrate(upper: float) -> float:
        # A further substitution a = upper * u**4 smooths the integrand at zero.
        u = (nodes + 1) / 2
        return float(np.sum(weights * np.sin(upper * u**4) ** (dof - 1) * upper * u**3))

    return integrate(math.atan2(math.sqrt(dof), abs(t))) / integrate(math.pi / 2)


def mean(values: Sequence[Fraction]) -> float | None:
    return float(statistics.mean(values)) if values else None


def welch(treatment: Sequence[Fraction], control: Sequence[Fraction]) -> tuple:
    """Run Welch's t-test and return the mean difference, t, p-value and degrees of freedom."""
    if not treatment or not control:
        return None, None, None, None
    mean_diff = float(statistics.mean(treatment) - statistics.mean(control))
    if (
        min(len(treatment), len(control)) < 2
        or len(set(treatment)) == len(set(control)) == 1
    ):
        return mean_diff, None, None, None
    a, b = (
        statistics.variance(sample) / len(sample) for sample in (treatment, control)
    )
    t = mean_diff / math.sqrt(a + b)
    dof = float(
        (a + b) ** 2 / (a**2 / (len(treatment) - 1) + b**2 / (len(control) - 1))
    )
    return mean_diff, t, _zero_small_p_value(student_t_two_tailed_p(t, dof)), dof


def levene_test(*samples: Sequence[Fraction]) -> tuple:
    """Return the ANOVA F statistic and p-value of absolute deviations from each sample's median."""
    if not all(samples):
        return None, None
    deviations = []
    for sample in samples:
        median = statistics.median(sample)
        deviations.append([abs(value - median) for value in sample])
    pooled = [deviation for group in deviations for deviation in group]
    ss_within = sum(statistics.pvariance(group) * len(group) for group in deviations)
    if ss_within == 0:
        return None, None
    ss_between = statistics.pvariance(pooled) * len(pooled) - ss_within
    f = float(ss_between / ss_within * (len(pooled) - 2))
    return f, _zero_small_p_value(student_t_two_tailed_p(math.sqrt(f), len(pooled) - 2))


def _shapiro_weights(n: int) -> np.ndarray:
    if n == 3:
        return np.array([-1, 0, 1]) / math.sqrt(2)
    scores = np.array(
        [NORMAL.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    # Royston's corrections to the last and the second-last weight, highest power first.
    corrections = [
        [-2.706056, 4.434685, -2.07119, -0.147981, 0.221157, 0],
        [-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0],
    ][: 2 if n > 5 else 1]
    tail_weights = np.array(
        [
            scores[-1 - i] / np.linalg.norm(scores) + np.polyval(correction, n**-0.5)
            for i, correction in enumerate(corrections)
        ]
    )
    inner = scores[len(tail_weights) : -len(tail_weights)]
    inner = (
        inner / np.linalg.norm(inner) * math.sqrt(1 - 2 * tail_weights @ tail_weights)
    )
    return np.concatenate([-tail_weights, inner, tail_weights[::-1]])


def shapiro_wilk_test(sample: Sequence[Fraction]) -> tuple:
    """Return W, the squared correlation of sorted values with explicit weights, and its p-value."""
    n = len(sample)
    if n < 3 or len(set(sample)) == 1:
        return None, None
    w = min(
        1.0,
        float(np.corrcoef(_shapiro_weights(n), sorted(map(float, sample)))[0, 1]) ** 2,
    )
    if n == 3:
        return w, _zero_small_p_value(
            6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
        )
    if n <= 11:
        y = -math.log(0.459 * n - 2.273 - math.log(1 - w))
        mu = np.polyval([-0.0006714, 0.025054, -0.39978, 0.544], n)
        sigma = math.exp(np.polyval([-0.0020322, 0.062767, -0.77857, 1.3822], n))
    else:
        y = math.log(1 - w)
        mu = np.polyval([0.0038915, -0.083751, -0.31082, -1.5861], math.log(n))
        sigma = math.exp(np.polyval([0.0030302, -0.082676, -0.4803], math.log(n)))
    return w, _zero_small_p_value(math.erfc((y - mu) / sigma / math.sqrt(2)) / 2)
