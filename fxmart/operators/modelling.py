"""Models over the sales history: customer segments and a revenue forecast.

Both are fitted on Spark: k-means from Spark ML over per-customer features,
and a least-squares trend per currency computed from aggregate sums, so no
history is gathered on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import SPAN_START
from ..functions.calendar import month_start
from ..functions.money import line_total, money_sum
from ..plans.intermediate import materialize
from .staging import is_sale


def rfm_features(typed: DataFrame) -> DataFrame:
    """Per customer with a sale line: recency (days), frequency (sale invoices), monetary (net GBP).

    A customer whose sales are all undated counts as last seen when records
    began; one whose lines are all unpriced spent nothing.
    """
    last_time = typed.agg(F.max("invoice_date")).first()[0]
    reference_day = F.date_add(F.lit(last_time).cast("date"), 1)
    sale = is_sale(F.col("invoice_id"))
    per = typed.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(F.when(sale, F.to_date("invoice_date"))).alias("_last_sale_day"),
        F.countDistinct(F.when(sale, F.col("invoice_id"))).alias("frequency"),
        money_sum(line_total(F.col("price"), F.col("quantity"))).alias("monetary"),
    )
    return per.where(F.col("frequency") > 0).select(
        "customer_id",
        F.datediff(reference_day, F.coalesce("_last_sale_day", F.lit(SPAN_START).cast("date"))).alias("recency_days"),
        "frequency",
        F.coalesce("monetary", F.lit(0)).alias("monetary"),
    )


def _signed_log(col):
    """log(1 + |x|) with the sign of x, so refunds (negative spend) stay comparable."""
    return F.signum(col) * F.log1p(F.abs(col))


def customer_segments_kmeans(typed: DataFrame, k: int = 4, seed: int = 17, max_iter: int = 30) -> DataFrame:
    """Cluster customers on standardised log recency, frequency and monetary value into ``k`` groups."""
    features = materialize(rfm_features(typed), "customer-features").select(
        "*",
        F.log1p(F.col("recency_days").cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        _signed_log(F.col("monetary").cast("double")).alias("_m"),
    )
    assembled = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(features)
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        F.col("segment").cast("int").alias("segment"),
    )


def revenue_forecast(monthly: DataFrame, last_day: dt.date, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of GBP and local revenue per currency from a linear trend.

    ``monthly`` has (month, local_currency, total_base_price, total_local_price).
    ``last_day`` is the last day with invoices; a month it doesn't complete is
    left out. The trend is fitted by least squares over each currency's months
    from its first one on (month index as x), a month without revenue counting
    as zero. Sums of x, y, xy and x^2 per currency give the slope and intercept.
    Every currency is forecast for the same months, those after the last whole one.
    """
    next_day = last_day + dt.timedelta(days=1)
    last_month = F.add_months(F.lit(next_day.replace(day=1)), -1)
    known = monthly.where(F.col("month") <= last_month)
    spans = known.groupBy("local_currency").agg(F.min("month").alias("_first"))
    months = spans.select(
        "local_currency", F.explode(F.expr("sequence(_first, add_months(date'%s', -1), interval 1 month)" % next_day.replace(day=1))).alias("month")
    )
    recent = months.join(known, ["local_currency", "month"], "left").fillna(0, ["total_base_price", "total_local_price"])
    x = F.months_between("month", F.lit("2000-01-01").cast("date")).cast("double")
    fitted = recent.select(
        "local_currency",
        "month",
        x.alias("x"),
        F.col("total_base_price").cast("double").alias("yb"),
        F.col("total_local_price").cast("double").alias("yl"),
    ).groupBy("local_currency").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum("yb").alias("syb"),
        F.sum("yl").alias("syl"),
        F.sum(F.col("x") * F.col("yb")).alias("sxyb"),
        F.sum(F.col("x") * F.col("yl")).alias("sxyl"),
        F.max("month").alias("last_month"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")

    def slope(sy, sxy):
        return F.when(denom != 0, (F.col("n") * F.col(sxy) - F.col("sx") * F.col(sy)) / denom).otherwise(F.lit(0.0))

    def intercept(sy, sxy):
        return (F.col(sy) - slope(sy, sxy) * F.col("sx")) / F.col("n")

    coef = fitted.select(
        "local_currency",
        "last_month",
        "n",
        slope("syb", "sxyb").alias("bb"),
        intercept("syb", "sxyb").alias("ab"),
        slope("syl", "sxyl").alias("bl"),
        intercept("syl", "sxyl").alias("al"),
    )
    ahead = coef.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead"))
    month = F.add_months("last_month", F.col("months_ahead"))
    xf = F.months_between(month, F.lit("2000-01-01").cast("date")).cast("double")
    return ahead.select(
        "local_currency",
        month_start(month).alias("month"),
        "months_ahead",
        F.round(F.col("ab") + F.col("bb") * xf, 2).cast("decimal(38,2)").alias("forecast_base"),
        F.round(F.col("al") + F.col("bl") * xf, 2).cast("decimal(38,2)").alias("forecast_local"),
        F.col("n").alias("n_history_months"),
    )
