"""Histograms and density curves per group. Rows with a null key, or a null or NaN value, are excluded."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import round_float_noise
from marketlens.operators.joins import join_group_summary
from marketlens.operators.quantiles import count_values
from marketlens.runtime import materialize

# Beyond this many bandwidths the Gaussian kernel underflows to zero in double precision.
KERNEL_CUTOFF_BANDWIDTHS = 39
# Number of bandwidths a density curve extends past the minimum and maximum values.
CURVE_MARGIN_BANDWIDTHS = 3


def histogram(
    frame: DataFrame,
    keys: Sequence[str],
    value: str,
    width: Column | float,
    count: str = "n",
) -> DataFrame:
    """Return the non-empty bins of each group, numbered from 0 starting at the group's minimum.

    Bins include their lower edge, and the last bin also includes its upper edge. `width` may depend on the keys.
    """
    counts = materialize(count_values(frame, keys, value))
    bounds = counts.groupBy(*keys).agg(
        F.min("value").alias("least"), F.max("value").alias("greatest")
    )

    def to_bin_position(column: str) -> Column:
        return round_float_noise((F.col(column) - F.col("least")) / width)

    last_bin = F.greatest(F.ceil(to_bin_position("greatest")) - 1, F.lit(0))
    return (
        join_group_summary(counts, bounds, keys)
        .withColumn(
            "bin_no",
            F.least(F.floor(to_bin_position("value")), last_bin).cast("bigint"),
        )
        .groupBy(
            *keys,
            "bin_no",
            (F.col("least") + F.col("bin_no") * width).alias("bin_start")
        )
        .agg(F.sum("n").alias(count))
    )


def kernel_density(
    frame: DataFrame,
    keys: Sequence[str],
    value: str,
    n_points: int = 200,
    span: tuple[float, float] | None = None,
) -> DataFrame:
    """Compute each group's exact Gaussian kernel density estimate at `n_points` evenly spaced grid points `x`.

    The bandwidth follows Scott's rule. The grid covers `span` if given, otherwise the group's range plus a margin.
    Groups with fewer than two distinct values are omitted. `frame` is scanned twice.
    """
    values = frame.select(*keys, F.col(value).cast("double").alias("value")).dropna()
    margin = CURVE_MARGIN_BANDWIDTHS * F.col("bandwidth")
    start, stop = (
        (F.lit(float(edge)) for edge in span)
        if span
        else (F.col("least") - margin, F.col("most") + margin)
    )
    curve_params = materialize(
        values.groupBy(*keys)
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("least"),
            F.max("value").alias("most"),
            (F.stddev_samp("value") * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
        )
        .where((F.col("least") < F.col("most")) & (F.col("bandwidth") > 0))
        .select(
            *keys,
            "size",
            "bandwidth",
            start.alias("start"),
            ((stop - start) / (n_points - 1)).alias("step")
        )
    )

    def nearest_grid_index(x: Column) -> Column:
        steps = F.rint((x - F.col("start")) / F.col("step"))
        return F.least(F.greatest(steps, F.lit(0)), F.lit(n_points - 1)).cast("int")

    cutoff = KERNEL_CUTOFF_BANDWIDTHS * F.col("bandwidth")
    grid_indices = F.sequence(
        nearest_grid_index(F.col("value") - cutoff),
        nearest_grid_index(F.col("value") + cutoff),
    )
    x = F.col("start") + F.col("point_no") * F.col("step")
    distance = (x - F.col("value")) / F.col("bandwidth")
    kernel_sums = (
        join_group_summary(count_values(values, keys, "value"), curve_params, keys)
        .withColumn("point_no", F.explode(grid_indices))
        .groupBy(*keys, "point_no")
        .agg(F.sum(F.col("n") * F.exp(-0.5 * distance * distance)).alias("mass"))
    )
    density = F.zeroifnull("mass") / (
        F.col("size") * F.col("bandwidth") * math.sqrt(2 * math.pi)
    )
    return (
        curve_params.withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
        )
        .join(kernel_sums, [*keys, "point_no"], "left")
        .select(*keys, "point_no", x.alias("x"), density.alias("density"))
    )
