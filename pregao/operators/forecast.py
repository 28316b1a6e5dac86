"""Next-snapshot forecast of the daily quantity-change series of each index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forecast_daily_change(daily: DataFrame, window: int = 5) -> DataFrame:
    """Per index: forecast of the next snapshot's total quantity change, with its backtest error.

    The forecast is the mean of the last ``window`` observed values. ``mae`` is the mean
    absolute error of the same rule forecasting each past value from the ``window`` values
    before it (one step ahead), and ``mae_ingenuo`` that of forecasting zero, so the two can
    be compared. The daily series has one row per index and date, so these windows are small.
    """
    series = daily.select("indice", "data", F.col("somatoria_variacao").cast("double").alias("y"))
    order = Window.partitionBy("indice").orderBy("data")
    past = order.rowsBetween(-window, -1)
    scored = (series.withColumn("prev", F.avg("y").over(past))
              .withColumn("n_prev", F.count("y").over(past))
              .withColumn("pos", F.row_number().over(order)))
    backtest = (scored.where(F.col("n_prev") == window)
                .groupBy("indice").agg(F.avg(F.abs(F.col("y") - F.col("prev"))).alias("mae"),
                                       F.avg(F.abs("y")).alias("mae_ingenuo"),
                                       F.count(F.lit(1)).alias("testes")))
    last = Window.partitionBy("indice").orderBy(F.col("data").desc())
    recent = (scored.withColumn("recente", F.row_number().over(last))
              .where(F.col("recente") <= window)
              .groupBy("indice").agg(F.max("data").alias("data_base"), F.avg("y").alias("previsao"),
                                     F.count(F.lit(1)).alias("n")))
    return (recent.join(backtest, "indice", "left")
            .select("indice", "data_base", "previsao", "n", "mae", "mae_ingenuo",
                    F.coalesce("testes", F.lit(0)).alias("testes")))
