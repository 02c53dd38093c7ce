"""Cancellation risk of open orders, learned from closed orders' final statuses.

Closed orders (final status DELIVERED or CANCELLED) are the training set,
labelled 1 when cancelled. Each takes part once for every open status it has held, as
an open order in that status would have been seen then; orders delivered already closed
teach nothing about open ones. Features describe the order (status, total, lines, units,
weekday, month) and its customer's cancellation record. The customer rate is
computed leave-one-out from a per-customer aggregate joined back, so a
training order never sees its own label and no per-customer window gathers a
busy account into one task. A Spark ML logistic regression is trained on the
executors, and its probability of class 1 scores every open order.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.status import status_id_of

CANCELLED = status_id_of("CANCELLED")
DELIVERED = status_id_of("DELIVERED")
OPEN_STATUSES = {name.lower(): status_id_of(name) for name in ("PENDING", "SHIPPED")}
PRIOR_WEIGHT = 5.0  # pseudo-orders pulling a customer's rate towards the overall rate
FEATURES = ["log_total", "lines", "units", "weekend", "month", "customer_rate", "customer_orders",
            *OPEN_STATUSES]


def order_features(orders: DataFrame, order_lines: DataFrame, status_log: DataFrame) -> DataFrame:
    """One row per open order, and per closed order and open status it has held, with its
    label (null when open) and features."""
    per_order = order_lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"),
                                                    F.sum("quantity").alias("units"))
    closed = F.col("status_id").isin(CANCELLED, DELIVERED)
    base = (orders.join(per_order, "order_id", "left")
                  .withColumn("label", F.when(closed, (F.col("status_id") == CANCELLED).cast("double"))))
    per_customer = base.groupBy("customer_id").agg(F.count("label").alias("_closed"),
                                                  F.sum("label").alias("_cancelled"),
                                                  F.count(F.lit(1)).alias("customer_orders"))
    overall = base.agg(F.avg("label")).first()[0] or 0.0
    own_closed = F.when(F.col("label").isNotNull(), 1).otherwise(0)
    own_cancel = F.coalesce(F.col("label"), F.lit(0.0))
    rate = ((F.coalesce(F.col("_cancelled"), F.lit(0.0)) - own_cancel + F.lit(PRIOR_WEIGHT * overall))
            / (F.col("_closed") - own_closed + F.lit(PRIOR_WEIGHT)))
    held = status_log.select("order_id", F.col("old_status_id").alias("_held")).filter(
        ~F.col("_held").isin(CANCELLED, DELIVERED)).distinct()
    seen = (base.filter("label is not null").join(held, "order_id")
                .unionByName(base.filter("label is null").withColumn("_held", F.col("status_id"))))
    return (seen.join(per_customer, "customer_id", "left")
                .select("order_id", "customer_id", "status_id", "label",
                        F.log1p(F.col("total").cast("double")).alias("log_total"),
                        F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
                        F.coalesce("units", F.lit(0)).cast("double").alias("units"),
                        F.dayofweek("order_date").isin(1, 7).cast("double").alias("weekend"),
                        F.month("order_date").cast("double").alias("month"),
                        rate.cast("double").alias("customer_rate"),
                        F.log1p(F.col("customer_orders").cast("double")).alias("customer_orders"),
                        *[(F.col("_held") == status).cast("double").alias(name) for name, status in OPEN_STATUSES.items()]))


def train(features: DataFrame) -> PipelineModel:
    training = features.filter(F.col("label").isNotNull())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])
    return pipeline.fit(training)


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.withColumn("cancel_risk", vector_to_array("probability")[1])


def cancellation_risk_scores(orders: DataFrame, order_lines: DataFrame, status_log: DataFrame) -> DataFrame:
    """Open orders with the modelled probability that they end cancelled."""
    features = order_features(orders, order_lines, status_log).cache()
    model = train(features)
    open_orders = features.filter(F.col("label").isNull())
    return predict(model, open_orders).select("order_id", "customer_id", "status_id", "cancel_risk")
