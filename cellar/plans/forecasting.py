"""Learned estimates: monthly volume forecasts and outlet closure risk.

Both are trained and applied with Spark MLlib, so training data is built by
windows and joins over the whole tables and the models fit on the cluster.

* Volume forecast: one series per (state, SKU) of monthly shipped cases.
  Features for a target month h months after the forecast origin are the
  last three months' cases at the origin, their mean, the same month a year
  earlier, and the plan quantity for the target month. Missing months count
  as 0. One linear model per horizon (1, 2, 3 months) is trained on every
  past origin and applied at the latest month.
* Closure risk: each pair of consecutive outlet snapshots is a training
  example; features come from the earlier snapshot (status, tier, channel,
  market type, business unit, whether status or owner changed since the
  snapshot before) and the label says whether the next snapshot shows the
  outlet Closed or Suspended. A logistic model scores outlets open in the
  latest snapshot.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions import parsing as P
from cellar.plans import outlets
from cellar.plans.reports import dated_actuals
from cellar.plans.silver import cleaned
from cellar.session import scratch_path
from cellar.session import materialize

HORIZONS = (1, 2, 3)


def detached(spark: SparkSession, model, loader):
    """The fitted model saved under the shared checkpoint folder and loaded back.

    A freshly fitted model keeps its training summary, which refers back to
    the session; scoring with such a model can fail to serialise its tasks in
    a session that has run observed writes. The reloaded model carries only
    its parameters.
    """
    path = scratch_path(spark, "model")
    model.write().save(path)
    return loader.load(path)


SERIES = ["statecode", "skucode"]


def _month_index(c: str) -> F.Column:
    return F.year(c) * 12 + F.month(c) - 1


def _index_month(c: str) -> F.Column:
    return F.make_date((F.col(c) / 12).cast("int"), (F.col(c) % 12 + 1).cast("int"), F.lit(1))


def monthly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases per (state, SKU, month index) over dated actuals with known codes."""
    a = dated_actuals(spark, source_dir).where(
        (F.col("skucode") != 0) & (F.col("statecode") != P.UNKNOWN_TEXT))
    return a.groupBy(*SERIES, _month_index("month").alias("m")).agg(
        F.sum("volumeactualcase").cast("double").alias("cases"))


def monthly_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    plan = cleaned(spark, source_dir, "sales_plan").where(
        (F.col("mon") != P.date_lit(P.UNKNOWN_DATE)) & (F.col("skucode") != 0))
    return plan.groupBy(*SERIES, _month_index("mon").alias("m")).agg(
        F.coalesce(F.sum("planqty"), F.lit(0.0)).cast("double").alias("plan"))


def origin_features(series: DataFrame) -> DataFrame:
    """Per series and origin month: lag features, with absent months counted as 0."""
    w = Window.partitionBy(*SERIES).orderBy("m")

    def lag(k):
        return F.coalesce(F.sum("cases").over(w.rangeBetween(-k, -k)), F.lit(0.0))

    return series.select(*SERIES, F.col("m").alias("origin"), F.col("cases").alias("lag0"),
                         lag(1).alias("lag1"), lag(2).alias("lag2"))


def _examples(series: DataFrame, plan: DataFrame, horizons) -> DataFrame:
    """Feature rows for the target months that follow each origin, with the target's cases."""
    feats = (origin_features(series)
             .withColumn("horizon", F.explode(F.array(*map(F.lit, horizons))))
             .withColumn("m", F.col("origin") + F.col("horizon")))
    season = series.select(*SERIES, (F.col("m") + 12).alias("m"), F.col("cases").alias("lag12"))
    target = series.select(*SERIES, "m", F.col("cases").alias("label"))
    return (feats.join(season, SERIES + ["m"], "left").join(plan, SERIES + ["m"], "left")
            .join(target, SERIES + ["m"], "left")
            .withColumn("mean3", (F.col("lag0") + F.col("lag1") + F.col("lag2")) / 3)
            .fillna(0.0, ["lag12", "plan", "label"]))


FEATURES = ["lag0", "lag1", "lag2", "mean3", "lag12", "plan"]


def with_quiet_series(series: DataFrame, last_origin: int, months: int = 12) -> DataFrame:
    """``series`` with a row of 0 cases at ``last_origin`` for recent series that sold nothing then."""
    recent = series.where(F.col("m").between(last_origin - months + 1, last_origin))
    quiet = recent.groupBy(*SERIES).agg(F.max("m").alias("latest")).where(F.col("latest") < last_origin)
    return series.unionByName(quiet.select(
        *SERIES, F.lit(last_origin).cast("int").alias("m"), F.lit(0.0).alias("cases")))


def forecast_volume(series: DataFrame, plan: DataFrame, last_origin: int | None = None,
                    horizons=HORIZONS) -> DataFrame:
    """Forecast cases for each series ``h`` months after ``last_origin`` (default: latest month).

    Models train only on targets at or before ``last_origin``, so passing an
    earlier origin gives an honest held-out forecast.
    """
    if last_origin is None:
        last_origin = series.agg(F.max("m")).first()[0]
    series = materialize(with_quiet_series(series, last_origin))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    examples = materialize(_examples(series, plan, horizons))
    outputs = []
    for h in horizons:
        ex = examples.where(F.col("horizon") == h)
        train = ex.where(F.col("m") <= last_origin)
        model = detached(series.sparkSession, LinearRegression(featuresCol="features", labelCol="label",
                                          regParam=0.01).fit(assembler.transform(train)),
                         LinearRegressionModel)
        live = ex.where(F.col("origin") == last_origin)
        scored = model.transform(assembler.transform(live))
        outputs.append(scored.select(
            *SERIES, _index_month("m").alias("month"), "horizon",
            F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_cases")))
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out


def monthly_volume_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases per state and SKU forecast for the three months after the latest month."""
    return forecast_volume(materialize(monthly_series(spark, source_dir)), monthly_plan(spark, source_dir))


# -- outlet closure risk ---------------------------------------------------------------

CATEGORIES = ["outlet_status", "outlet_tier", "channel", "market_type", "business_unit"]
AT_RISK = ("Closed", "Suspended")


def transition_examples(accepted: DataFrame) -> DataFrame:
    """One row per outlet and snapshot with features, and the next snapshot's status."""
    w = Window.partitionBy(outlets.KEY).orderBy(outlets.SNAPSHOT)
    rows = accepted.select(outlets.KEY, outlets.SNAPSHOT, *CATEGORIES, "owner_code")
    snaps = rows.select(outlets.SNAPSHOT).distinct()
    nxt = snaps.select(outlets.SNAPSHOT, F.lead(outlets.SNAPSHOT).over(
        Window.orderBy(outlets.SNAPSHOT)).alias("next_snapshot"))
    feats = (rows.withColumn("prev_status", F.lag("outlet_status").over(w))
             .withColumn("prev_owner", F.lag("owner_code").over(w))
             .withColumn("seen", F.row_number().over(w).cast("double"))
             .withColumn("status_changed", (F.col("prev_status").isNotNull()
                                            & (F.col("prev_status") != F.col("outlet_status")))
                         .cast("double"))
             .withColumn("owner_changed", (F.col("prev_owner").isNotNull()
                                           & (F.col("prev_owner") != F.col("owner_code")))
                         .cast("double")))
    later = rows.select(outlets.KEY, F.col(outlets.SNAPSHOT).alias("next_snapshot"),
                        F.col("outlet_status").alias("next_status"))
    return (feats.join(F.broadcast(nxt), outlets.SNAPSHOT)
            .join(later, [outlets.KEY, "next_snapshot"], "left"))


def _closure_pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_i" for c in CATEGORIES], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORIES],
                        outputCols=[f"{c}_v" for c in CATEGORIES], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORIES]
                          + ["status_changed", "owner_changed", "seen"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01)
    return Pipeline(stages=[idx, enc, vec, lr])


def closure_risk(examples: DataFrame, score_at=None) -> DataFrame:
    """Train on transitions before ``score_at`` and score outlets open at ``score_at``."""
    examples = materialize(examples)
    if score_at is None:
        score_at = examples.agg(F.max(outlets.SNAPSHOT)).first()[0]
    is_open = ~F.col("outlet_status").isin(*AT_RISK)
    stamp = P.timestamp_lit(score_at)
    train = (examples.where(is_open & F.col("next_status").isNotNull()
                            & (F.col("next_snapshot") <= stamp))
             .withColumn("label", F.col("next_status").isin(*AT_RISK).cast("double")))
    model = detached(examples.sparkSession, _closure_pipeline().fit(train), PipelineModel)
    live = examples.where(is_open & (F.col(outlets.SNAPSHOT) == stamp))
    scored = model.transform(live)
    return scored.select(outlets.KEY, "outlet_status", F.col(outlets.SNAPSHOT).alias("scored_at"),
                         vector_to_array("probability")[1].alias("closure_probability"))


def outlet_closure_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that each open outlet is Closed or Suspended in the next monthly snapshot."""
    accepted, _ = outlets.cleaned_snapshots(spark, source_dir)
    return closure_risk(transition_examples(accepted))
