"""Estimate the price formula's coefficients from reported prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.tariff import price_terms
from voltlake.operators.regression import fit_least_squares
from voltlake.sources.feeds import valid_readings


def price_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit base price, demand, renewable and peak coefficients by ordinary least squares.

    Returns one row. If the fit is underdetermined, all columns except the reading count are null.
    """
    readings = valid_readings(
        spark, data_dir, "event_time", "solar_kw", "wind_kw", "price_gbp"
    )
    terms = price_terms(F.col("power_kw"), "event_time")
    fit = fit_least_squares(readings, terms, F.col("price_gbp"))
    estimates = {
        "base_coef": fit.intercept,
        **{f"{name}_coef": fit.slopes.get(name) for name in terms},
        "rmse": fit.rmse,
    }
    return spark.range(1, numPartitions=1).select(
        F.lit(fit.rows).cast("bigint").alias("readings"),
        *(F.lit(value).cast("double").alias(name) for name, value in estimates.items()),
    )
