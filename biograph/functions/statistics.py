"""Upper-tail probability of the hypergeometric distribution, which has no Spark built-in."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_CONVERGENCE_TOLERANCE = 1e-18


def hypergeometric_tail(
    hits: Column, draws: Column, marked: Column, population: Column
) -> Column:
    """Return the probability of at least ``hits`` marked items in ``draws`` without replacement."""
    return F.pandas_udf(_compute_tail_probability, DoubleType())(
        hits, draws, marked, population
    )


def _compute_tail_probability(
    hits: pd.Series, draws: pd.Series, marked: pd.Series, population: pd.Series
) -> pd.Series:
    # Sum probabilities relative to that of the observed outcome. This avoids log-factorials,
    # which lose most of their precision to cancellation in a large population.
    both, drawn_only, marked_only, neither = (
        cell.to_numpy(dtype=float)
        for cell in (
            hits,
            draws - hits,
            marked - hits,
            population - draws - marked + hits,
        )
    )
    with np.errstate(over="ignore", invalid="ignore"):
        upper_mass = _relative_tail_mass(drawn_only, marked_only, both, neither)
        lower_mass = _relative_tail_mass(both, neither, drawn_only, marked_only)
    return pd.Series(1 / (1 + lower_mass / (1 + upper_mass)))


def _relative_tail_mass(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Sum the relative probabilities of 2x2 tables formed by moving counts from a, b to c, d."""
    mass, term = np.zeros(len(a)), np.ones(len(a))
    active, step = np.arange(len(a)), 0
    while len(active):
        numerator = (a[active] - step) * (b[active] - step)
        term = term * (numerator / ((c[active] + step + 1) * (d[active] + step + 1)))
        mass[active] += term
        unconverged = term > _CONVERGENCE_TOLERANCE * mass[active]
        active = active[unconverged]
        term = term[unconverged]
        step = step + 1
    return mass
