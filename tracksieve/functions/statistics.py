"""Statistical formulas over aggregated counts and moments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this limit, Student's t matches the normal distribution to eight decimal places, while
# dof / (dof + t^2) gets too close to 1 for double precision.
_MAX_DEGREES_OF_FREEDOM = 1e8


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator``, defaulting to 0 when undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0d)"


def f1_sql(true_positives: str = "tp", errors: str = "fp + fn") -> str:
    """Return SQL for a class's F1 score, or 0 when undefined. ``errors`` is FP plus FN."""
    return safe_divide_sql(
        f"2 * ({true_positives})", f"2 * ({true_positives}) + ({errors})"
    )


def student_t_p_value(statistic: str, degrees_of_freedom: str) -> Column:
    """Return the two-sided p-value of a t statistic, or null unless both inputs are finite.

    The incomplete beta function comes from Commons Math, which ships with every Spark
    distribution, so evaluation stays in the JVM.
    """
    dof = f"least({degrees_of_freedom}, {_MAX_DEGREES_OF_FREEDOM}d)"
    return F.expr(f"""
        CASE WHEN abs({statistic}) + {degrees_of_freedom} < double('inf') THEN double(java_method(
            'org.apache.commons.math3.special.Beta', 'regularizedBeta',
            {dof} / ({dof} + {statistic} * {statistic}), {dof} / 2, 0.5d))
        END""")
