"""Per-station autocorrelation statistics: lagged correlations, ACF, PACF and the Ljung-Box test."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    first,
    inline,
    lit,
    log10,
    posexplode,
    regr_count,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from airseries.functions.distributions import Z_95, chi_square_tail
from airseries.functions.numeric import TOLERANCE, pearson
from airseries.operators.columns import stack_columns
from airseries.operators.vectorized import (
    BLOCK_ROWS,
    pack_into_blocks,
    numpy_to_list_column,
    list_column_to_numpy,
)
from airseries.operators.windows import add_lag_features, full_series_window
from airseries.schemas import STATION

# The default number of lags is 10 * log10(n). Exceeding this would take an unrealistic 10^8 hours.
_MAX_DEFAULT_LAGS = 80


def correlation_matrix(series: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of columns per station."""
    cells = [
        struct(
            lit(a).alias("column_a"),
            lit(b).alias("column_b"),
            regr_count(a, b).alias("n"),
            pearson(col(a), col(b)).alias("correlation"),
        )
        for a, b in product(columns, repeat=2)
    ]
    matrices = series.groupBy(STATION).agg(array(*cells).alias("cells"))
    return matrices.select(STATION, inline("cells"))


def lag_correlations(series: DataFrame, max_lag: int = 24) -> DataFrame:
    """Compute the Pearson correlation of an hourly grid with each of its lags, preserving gaps."""
    lags = range(1, max_lag + 1)
    lagged_values = stack_columns(
        "lag_hours", "earlier", {lag: col(f"value_lag{lag}") for lag in lags}
    )
    return (
        add_lag_features(series, lags)
        .select(STATION, "value", lagged_values)
        .groupBy(STATION, "lag_hours")
        .agg(
            regr_count("value", "earlier").alias("n"),
            pearson(col("value"), col("earlier")).alias("correlation"),
        )
    )


def autocorrelations(series: DataFrame, value: Column, max_lag: int) -> DataFrame:
    """Compute the sample autocorrelation `acf` of each station's `n` values, per `lag` from 0.

    Nulls are dropped and the remaining values treated as consecutive. Lags stop at `max_lag` or
    n - 1, and `acf` is null for a constant series. Lag products are summed per block, using the
    tail of the previous block as overlap, which avoids duplicating rows for each lag.
    """
    x = col("x")
    series_window = full_series_window()
    centred = (
        series.select(STATION, "ts", value.alias("x"))
        .filter(x.isNotNull())
        .select(
            STATION,
            "ts",
            (x - avg(x).over(series_window)).alias("x"),
            count("*").over(series_window).alias("n"),
            (
                F.max(x).over(series_window) - F.min(x).over(series_window) >= TOLERANCE
            ).alias("varies"),
        )
    )

    @arrow_udf("array<double>")
    def lag_products(blocks: pa.Array, prev_blocks: pa.Array) -> pa.Array:
        pairs = zip(
            list_column_to_numpy(blocks), list_column_to_numpy(prev_blocks), strict=True
        )
        return numpy_to_list_column(
            [_lag_products(block, prev_block, max_lag) for block, prev_block in pairs]
        )

    blocks = pack_into_blocks(
        centred, "x", ["n", "varies"], max(BLOCK_ROWS, max_lag)
    ).withColumn(
        "previous", F.lag("values").over(Window.partitionBy(STATION).orderBy("block"))
    )
    partial_sums = posexplode(lag_products("values", "previous")).alias(
        "lag", "product"
    )
    acf = when(
        col("varies"), try_divide("product", first("product").over(_lag_window()))
    )
    # Repartition by station so that the aggregation and all later windows share one shuffle.
    return (
        blocks.select(STATION, "n", "varies", partial_sums)
        .filter(col("lag") < col("n"))
        .repartition(STATION)
        .groupBy(STATION, "n", "varies", "lag")
        .agg(F.sum("product").alias("product"))
        .select(STATION, "lag", "n", acf.alias("acf"))
    )


def _lag_products(
    block: np.ndarray, prev_block: np.ndarray, max_lag: int
) -> np.ndarray:
    extended = np.concatenate([np.zeros(max_lag), prev_block, block])[
        -(max_lag + len(block)) :
    ]
    return np.correlate(extended, block)[::-1]


def _lag_window() -> WindowSpec:
    return Window.partitionBy(STATION).orderBy("lag")


def _filter_valid_lags(correlations: DataFrame) -> DataFrame:
    return correlations.filter((col("lag") > 0) & col("acf").isNotNull())


def acf(series: DataFrame, value: Column, max_lag: int | None = None) -> DataFrame:
    """Compute the ACF from lag 1, with the half-width of Bartlett's 95% `band` around zero."""
    correlations = _filter_valid_lags(
        autocorrelations(series, value, max_lag or _MAX_DEFAULT_LAGS)
    )
    if max_lag is None:
        correlations = correlations.filter(col("lag") <= ceil(10 * log10("n")))
    preceding_lags = _lag_window().rowsBetween(Window.unboundedPreceding, -1)
    sum_squares = coalesce(
        F.sum(col("acf") * col("acf")).over(preceding_lags), lit(0.0)
    )
    return correlations.withColumn(
        "band", Z_95 * sqrt((1 + 2 * sum_squares) / col("n"))
    )


def pacf(series: DataFrame, value: Column, max_lag: int = 72) -> DataFrame:
    """Compute the Yule-Walker PACF and its 95% `band` for stations with over 2 * max_lag values."""
    acf_by_lag = sort_array(collect_list(struct("lag", "acf")))["acf"]
    pacf_values = arrow_udf(_durbin_levinson, "array<double>")("acf")
    return (
        _filter_valid_lags(autocorrelations(series, value, max_lag))
        .filter(col("n") > 2 * max_lag)
        .groupBy(STATION, "n")
        .agg(acf_by_lag.alias("acf"))
        .select(STATION, "n", posexplode(pacf_values).alias("index", "pacf"))
        .select(STATION, (col("index") + 1).alias("lag"), "n", "pacf")
        .withColumn("band", Z_95 / sqrt("n"))
    )


def _durbin_levinson(correlations: pa.Array) -> pa.Array:
    """Solve the Yule-Walker equations order by order, vectorized over a batch of stations."""
    r = np.array(list_column_to_numpy(correlations), ndmin=2)
    ar_coeffs = np.zeros_like(r)
    pacf_values = np.zeros_like(r)
    error_variance = np.ones(len(r))
    for order in range(r.shape[1]):
        predicted = np.sum(ar_coeffs[:, :order] * r[:, :order][:, ::-1], axis=1)
        reflection_coeff = (r[:, order] - predicted) / error_variance
        ar_coeffs[:, :order] -= (
            reflection_coeff[:, None] * ar_coeffs[:, :order][:, ::-1]
        )
        ar_coeffs[:, order] = pacf_values[:, order] = reflection_coeff
        error_variance *= 1 - reflection_coeff**2
    return numpy_to_list_column(list(pacf_values))


def ljung_box(
    series: DataFrame, value: Column, lags: Sequence[int] = (10, 24, 48)
) -> DataFrame:
    """Run the Ljung-Box (1978) test that all autocorrelations up to each of `lags` are zero."""
    n, lag = col("n"), col("lag")
    statistic = (
        n * (n + 2) * F.sum(col("acf") * col("acf") / (n - lag)).over(_lag_window())
    )
    return (
        _filter_valid_lags(autocorrelations(series, value, max(lags)))
        .select(STATION, "lag", "n", statistic.alias("statistic"))
        .filter(lag.isin(*lags))
        .withColumn("p_value", chi_square_tail(col("statistic"), lag))
    )


def half_life(
    series: DataFrame,
    value: Column,
    max_lag: int = 300,
    report_lags: Sequence[int] = (24, 72),
) -> DataFrame:
    """Return the first lag with autocorrelation below 0.5, and `acf_<lag>` for `report_lags`."""
    lag, correlation = col("lag"), col("acf")
    return (
        autocorrelations(series, value, max_lag)
        .groupBy(STATION, "n")
        .agg(
            F.min(when(correlation < 0.5, lag)).alias("half_life"),
            *(
                F.max(when(lag == k, correlation)).alias(f"acf_{k}")
                for k in report_lags
            ),
        )
    )
