from pyspark.sql import functions as F

from cellar.plans import forecasting as FC


def test_forecast_beats_last_month_on_held_out_months(spark, sf001):
    series = FC.monthly_series(spark, sf001).cache()
    plan = FC.monthly_plan(spark, sf001).cache()
    last = series.agg(F.max("m")).first()[0]
    origin = last - 3
    fc = FC.forecast_volume(series, plan, origin)
    assert {r[0] for r in fc.select("horizon").distinct().collect()} == {1, 2, 3}
    actual = series.select(*FC.SERIES, "m", "cases")
    naive = FC.origin_features(series).where(F.col("origin") == origin).select(*FC.SERIES, "lag0")
    ev = (fc.withColumn("m", F.year("month") * 12 + F.month("month") - 1)
          .join(actual, FC.SERIES + ["m"], "left").join(naive, FC.SERIES, "left")
          .fillna(0.0, ["cases", "lag0"]))
    mae, base = ev.agg(F.avg(F.abs(F.col("forecast_cases") - F.col("cases"))),
                       F.avg(F.abs(F.col("lag0") - F.col("cases")))).first()
    assert mae < base
