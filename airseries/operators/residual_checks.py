"""Residual diagnostics: moments, histograms, kernel densities and Q-Q plots."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    floor,
    lag,
    least,
    lit,
    map_from_entries,
    posexplode,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    try_element_at,
    when,
)

from airseries.functions.distributions import student_t_quantile
from airseries.functions.numeric import MIN_VARIANCE, TOLERANCE
from airseries.operators.columns import stack_columns
from airseries.operators.vectorized import (
    pack_into_blocks,
    numpy_to_list_column,
    list_column_to_numpy,
)
from airseries.operators.windows import (
    station_time_window,
    position,
    full_series_window,
)
from airseries.schemas import STATION

# Cap on the squared distance in bandwidths. Beyond it, weights are below 1e-130 and exp() is slow.
_MAX_KERNEL_DISTANCE = 600.0


def run_residual_tests(series: DataFrame, column: str) -> DataFrame:
    """Compute Jarque-Bera, lag-1 Ljung-Box and the variance ratio for each station.

    The variance ratio is the last third of the series over the first third. Stations with fewer
    than three values or a constant series are omitted.
    """
    resid = col(column)
    centred = col("centred")
    n = col("n")
    row_number = col("place")
    segment_size = F.round(n / 3)
    moments = (
        series.filter(resid.isNotNull())
        .withColumns(
            {
                "centred": resid - avg(resid).over(full_series_window()),
                "n": F.count("*").over(full_series_window()),
                "place": position(),
            }
        )
        .withColumn("previous", lag(centred).over(station_time_window()))
        .groupBy(STATION, "n")
        .agg(
            avg(centred * centred).alias("m2"),
            avg(centred * centred * centred).alias("m3"),
            avg(centred * centred * centred * centred).alias("m4"),
            F.sum(centred * col("previous")).alias("lag_product"),
            F.sum(when(row_number <= segment_size, resid * resid)).alias("early"),
            F.sum(when(row_number > n - segment_size, resid * resid)).alias("late"),
        )
        .filter((n >= 3) & (col("m2") >= MIN_VARIANCE))
    )
    m2, early_sum_sq = col("m2"), col("early")
    skewness = col("m3") / m2**1.5
    kurtosis = col("m4") / m2**2 - 3
    jarque_bera = n / 6 * (skewness**2 + kurtosis**2 / 4)
    lag1_autocorr = col("lag_product") / (n * m2)
    return moments.select(
        STATION,
        n,
        skewness.alias("skewness"),
        kurtosis.alias("excess_kurtosis"),
        jarque_bera.alias("jarque_bera"),
        exp(-jarque_bera / 2).alias("jarque_bera_p"),
        (n * (n + 2) * lag1_autocorr**2 / (n - 1)).alias("ljung_box_1"),
        when(early_sum_sq >= MIN_VARIANCE, col("late") / early_sum_sq).alias(
            "variance_ratio"
        ),
    )


def compute_density_histogram(
    series: DataFrame, columns: Sequence[str], bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram per station and column (`measure`), including empty bins.

    Bins span the observed range and densities integrate to one. Constant columns are omitted.
    """
    x = col("x")
    low = col("low")
    width = col("width")
    bin_number = col("bin")
    measure_window = Window.partitionBy(STATION, "measure")
    count = coalesce(try_element_at("counts", bin_number), lit(0))
    return (
        series.select(
            STATION,
            stack_columns("measure", "x", {name: col(name) for name in columns}),
        )
        .filter(x.isNotNull())
        .withColumns(
            {
                "low": F.min(x).over(measure_window),
                "high": F.max(x).over(measure_window),
            }
        )
        .filter(col("high") - low >= TOLERANCE)
        .withColumn("width", (col("high") - low) / bins)
        .withColumn("bin", least(floor((x - low) / width) + 1, lit(bins)).cast("int"))
        .groupBy(STATION, "measure", "low", "width", "bin")
        .count()
        .groupBy(STATION, "measure", "low", "width")
        .agg(
            map_from_entries(collect_list(struct("bin", "count"))).alias("counts"),
            F.sum("count").alias("total"),
        )
        .withColumn("bin", explode(sequence(lit(1), lit(bins))))
        .select(
            STATION,
            "measure",
            bin_number,
            (low + (bin_number - 1) * width).alias("bin_low"),
            (low + bin_number * width).alias("bin_high"),
            count.alias("n"),
            (count / (col("total") * width)).alias("density"),
        )
    )


def estimate_kernel_density(
    series: DataFrame, column: str, points: int = 200
) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's bandwidth on a uniform grid over each station's range.

    Every value contributes to every grid point. Constant series are omitted.
    """
    value = col(column)
    station_window = full_series_window()
    low = col("low")
    step = col("step")
    bandwidth = col("bandwidth")
    n = col("n")
    scaled = (
        series.filter(value.isNotNull())
        .withColumns(
            {
                "n": F.count("*").over(station_window),
                "low": F.min(value).over(station_window),
                "high": F.max(value).over(station_window),
                "spread": stddev_samp(value).over(station_window),
            }
        )
        .filter(col("high") - low >= TOLERANCE)
        .withColumns(
            {
                "step": (col("high") - low) / (points - 1),
                "bandwidth": col("spread") * n**-0.2,
            }
        )
        .withColumn("scaled", (value - low) / bandwidth)
    )

    @arrow_udf("array<double>")
    def kernel_sums(blocks: pa.Array, steps: pa.Array) -> pa.Array:
        pairs = zip(list_column_to_numpy(blocks), steps.to_pylist(), strict=True)
        return numpy_to_list_column(
            [
                _kernel_sums(block, np.arange(points) * spacing)
                for block, spacing in pairs
            ]
        )

    constant_cols = ["n", "low", "step", "bandwidth"]
    partial_sums = posexplode(kernel_sums("values", step / bandwidth)).alias(
        "index", "mass"
    )
    return (
        pack_into_blocks(scaled, "scaled", constant_cols)
        .select(STATION, *constant_cols, partial_sums)
        .groupBy(STATION, *constant_cols, "index")
        .agg(F.sum("mass").alias("mass"))
        .select(
            STATION,
            (col("index") + 1).alias("point"),
            (low + col("index") * step).alias("x"),
            bandwidth,
            (col("mass") / (n * bandwidth * math.sqrt(2 * math.pi))).alias("density"),
        )
    )


def _kernel_sums(values: np.ndarray, grid: np.ndarray) -> np.ndarray:
    squared_distances = np.minimum(
        np.square(grid[:, None] - values), _MAX_KERNEL_DISTANCE
    )
    return np.exp(-0.5 * squared_distances).sum(axis=1)


def compute_student_t_qq(series: DataFrame, column: str) -> DataFrame:
    """Compute Q-Q points and their fitted line against Student's t with `nu` degrees of freedom.

    Uses Filliben's (1975) plotting positions. Each station needs at least two values and a
    positive `nu` column.
    """
    n, rank = col("n"), col("position")
    rank_window = Window.partitionBy(STATION).orderBy("sample_quantile")
    station_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_prob = F.pow(lit(0.5), 1 / n)
    probability = (
        when(rank == 1, 1 - max_prob)
        .when(rank == n, max_prob)
        .otherwise((rank - 0.3175) / (n + 0.365))
    )
    return (
        series.filter(col(column).isNotNull() & (col("nu") > 0))
        .select(STATION, "nu", col(column).alias("sample_quantile"))
        .withColumns(
            {
                "position": F.row_number().over(rank_window).cast("long"),
                "n": F.count("*").over(station_window),
            }
        )
        .filter(n >= 2)
        .withColumn("t_quantile", student_t_quantile(probability, col("nu")))
        .select(
            STATION,
            rank,
            "sample_quantile",
            "t_quantile",
            regr_slope("sample_quantile", "t_quantile")
            .over(station_window)
            .alias("slope"),
            regr_intercept("sample_quantile", "t_quantile")
            .over(station_window)
            .alias("intercept"),
        )
    )


def compute_band_calibration(
    standardized: DataFrame, levels: Sequence[float] = (50, 90, 99)
) -> DataFrame:
    """Measure how often `z` falls in the central `level` percent of the innovation distribution.

    A well-calibrated model has `coverage_pct` near the nominal level and equal misses in each tail.
    """
    nu = col("nu")
    z = col("z")
    bound = col("edge")
    quantile = student_t_quantile((100 + col("level")) / 200, nu)
    blocks = pack_into_blocks(standardized.filter(nu > 2), "z", ["nu"])
    return (
        blocks.withColumn("level", explode(lit([float(level) for level in levels])))
        .withColumn("edge", quantile * sqrt(1 - 2 / nu))
        .withColumn("z", explode("values"))
        .groupBy(STATION, "level")
        .agg(
            F.count("*").alias("n"),
            count_if(z < -bound).alias("below"),
            count_if(z > bound).alias("above"),
            (100 * count_if(F.abs(z) <= bound) / F.count("*")).alias("coverage_pct"),
        )
    )
