"""Customer churn prediction."""

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from demoyard.marketing.customers import clean_customers
from demoyard.marketing.events import deduplicate_events
from demoyard.operators.running import with_running_total
from demoyard.sources.output import JobOutput
from demoyard.sources.scratch import materialize
from demoyard.sources.tables import read_tables

# Counts and amounts are log-transformed so that a single outlier can't dominate the model.
# Missing values are imputed with 0 and flagged by a separate indicator feature.
FEATURES = (
    "ln(1 + idle_days)",
    "least(idle_days, 1000) / 365",
    "int(last_activity_date IS NULL)",
    "ln(1 + greatest(datediff(to_date(exported_at), signup_date), 0))",
    "int(signup_date IS NULL)",
    "ln(1 + least(greatest(lifetime_value, 0), 1e12))",
    "int(lifetime_value IS NULL)",
    "ln(1 + delivered)",
    "ln(1 + opens)",
    "ln(1 + clicks)",
    "least(opens / (delivered + 2), 2)",
    "least(clicks / (delivered + 2), 2)",
    "bounces / (delivered + bounces + 2)",
    "int(complaints > 0)",
)


def build_churn_features(raw_customers: DataFrame, events: DataFrame) -> DataFrame:
    """Build each customer's `label`, `data_split` and `inputs` (features, excluding the segment)."""
    activity = (
        deduplicate_events(events.where("customer_id IS NOT NULL"), "customer_id")
        .where("event_type <> 'sent'")
        .groupBy(col("customer_id").alias("id"))
        .agg(
            expr("count_if(event_type = 'delivered') AS delivered"),
            expr("count_if(event_type = 'open') AS opens"),
            expr("count_if(event_type = 'click') AS clicks"),
            expr("count_if(event_type = 'bounce') AS bounces"),
            expr("count_if(event_type IN ('optout', 'spam')) AS complaints"),
        )
    )
    idle_days = expr("greatest(datediff(to_date(exported_at), last_activity_date), 0)")
    features_sql = ", ".join(f"double(zeroifnull({feature}))" for feature in FEATURES)
    return (
        clean_customers(raw_customers)
        .withColumn("idle_days", idle_days)
        .join(activity, "id", "left")
        .selectExpr(
            "id",
            "int(customer_segment = 'Churned') AS label",
            """CASE WHEN customer_segment IS NULL THEN 'unlabelled'
                    WHEN right(id, 1) IN ('0', '5') THEN 'test'
                    ELSE 'train' END AS data_split""",
            f"array({features_sql}) AS inputs",
        )
    )


def train_model(features: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the train split and save it.

    One all-zero example per class is added as a prior. This has a negligible effect on a real
    training set and keeps the model well-defined when a class has no examples.
    """
    prior_df = features.sparkSession.range(0, 2, 1, 1).selectExpr(
        "int(id) AS label", f"array_repeat(0d, {len(FEATURES)}) AS inputs"
    )
    train_df = (
        features.where("data_split = 'train'").select("label", "inputs").union(prior_df)
    )
    estimator = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4)
    estimator.fit(train_df.withColumn("features", array_to_vector("inputs"))).save(
        model_path
    )


def score_customers(features: DataFrame, model_path: str) -> DataFrame:
    """Predict each customer's churn probability using the saved model."""
    model = LogisticRegressionModel.load(model_path)
    predictions = model.transform(
        features.withColumn("features", array_to_vector("inputs"))
    )
    # Round to nine decimals to mask floating-point noise from the training tasks' summation order.
    score = F.round(vector_to_array("probability")[1], 9)
    return predictions.select("id", "label", "data_split", score.alias("churn_score"))


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Compute the customer count, churned count and exact ROC AUC for each labelled split."""
    counts_by_score = (
        scores.where("label IS NOT NULL")
        .groupBy("data_split", "churn_score")
        .agg(
            expr("count_if(label = 1) AS leavers"),
            expr("count_if(label = 0) AS stayers"),
        )
    )
    cumulative_counts = with_running_total(
        counts_by_score, ["data_split"], ["churn_score"], col("stayers"), "so_far"
    )
    return cumulative_counts.groupBy("data_split").agg(
        expr("sum(leavers + stayers) AS customers"),
        expr("sum(leavers) AS leavers"),
        expr("""try_divide(sum(leavers * (so_far - stayers / 2)),
                          double(sum(leavers)) * sum(stayers)) AS area_under_roc"""),
    )


def churn_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a churn model with the Churned segment as the positive class and score all customers.

    Customers whose ID ends in 0 or 5 are held out for testing. Saves the model and writes
    `churn_scores` and `churn_quality`, which includes the path of the evaluated model.
    """
    output = JobOutput(spark, output_dir)
    model_path = output.path(f"churn_models/{uuid.uuid4().hex}")
    features = materialize(
        build_churn_features(
            *read_tables(spark, data_dir, "raw_customers", "mail_events")
        )
    )
    train_model(features, model_path)
    scores = output.publish("churn_scores", score_customers(features, model_path))
    output.publish(
        "churn_quality", evaluate_scores(scores).withColumn("model", lit(model_path))
    )
    return scores
