"""Predict a statement's failure probability and duration from features available before it runs.

Both models are ridge-regularised linear models over hashed features, so no vocabulary is needed and
a job or user unseen in training contributes nothing. They are trained on older executions and
evaluated on a holdout set of the most recent days.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from lineweave.functions import exprs, times
from lineweave.plans.staging import materialize

# Count features aggregated from each query plan.
PLAN_COUNTS = {
    "nodes": "count(*)",
    "leaves": "count_if(is_leaf)",
    "joins": "count_if(contains(node_kind, 'Join'))",
    "sorting_joins": "count_if(node_kind = 'SortMergeJoinExec')",
    "windows": "count_if(node_kind = 'WindowExec')",
    "jdbc_reads": "count_if(leaf_kind = 'JDBCRelation')",
    "hbase_reads": "count_if(leaf_kind = 'HBaseRelation')",
    "files": "sum(files)",
}

HASH_BUCKETS = 1 << 16

# maxIter is effectively unlimited, so training stops only on convergence.
_CONVERGENCE_PARAMS = {"tol": 1e-4, "maxIter": 2**31 - 1}


class Target(NamedTuple):
    """A prediction target: its row filter, label, categorical features, estimator and prior for an empty training set."""

    eligible: str
    label: str
    categories: list[str]
    estimator: Callable[..., Estimator]
    ridge: float
    prior: float


FAILURE = Target(
    eligible="NOT is_streaming",
    label="double(status != 'SUCCEEDED')",
    categories=["command", "provider", "app_name"],
    estimator=lambda **params: LogisticRegression(family="binomial", **params),
    ridge=8.0,
    prior=0.5,
)
LOG_SECONDS = Target(
    eligible="NOT is_streaming AND status = 'SUCCEEDED' AND duration_ns > 0",
    label="ln(duration_ns / 1e9)",
    categories=["command", "provider", "app_name", "exec_user"],
    estimator=lambda **params: LinearRegression(solver="l-bfgs", **params),
    ridge=2.0,
    prior=0.0,
)


def build_examples(
    target: Target, executions: DataFrame, plan_nodes: DataFrame, held_out_days: int
) -> DataFrame:
    """Build features and a ``label`` for each eligible execution, flagging the most recent days as ``held_out``."""
    eligible = executions.where(target.eligible)
    (latest_end_micros,) = eligible.selectExpr(
        "nvl(max(unix_micros(ended_at)), 0)"
    ).first()
    plan_counts = (
        plan_nodes.withColumn("files", *exprs("array_size(input_files)"))
        .select("execution_id", "node_id", "node_kind", "is_leaf", "leaf_kind", "files")
        .distinct()
        .groupBy("execution_id")
        .agg(
            *exprs(
                *(f"{count_expr} AS {name}" for name, count_expr in PLAN_COUNTS.items())
            )
        )
    )
    labelled = eligible.selectExpr(
        "execution_id",
        "duration_ns",
        f"{target.label} AS label",
        f"unix_micros(ended_at) > {latest_end_micros - held_out_days * times.DAY_MICROS} AS held_out",
        *(f"nvl({column}, '') AS {column}" for column in target.categories),
    ).distinct()
    log_count_exprs = [f"ln(1 + nvl({name}, 0)) AS {name}" for name in PLAN_COUNTS]
    joined = labelled.join(plan_counts.hint("merge"), "execution_id", "left")
    return materialize(
        joined.selectExpr(
            *labelled.columns, *log_count_exprs, "double(nodes IS NULL) AS plan_lost"
        )
    )


def train(
    target: Target,
    all_examples: DataFrame,
    model_dir: str,
    hash_buckets: int = HASH_BUCKETS,
) -> int:
    """Fit a model on the training split, save it to a new directory, and return the iteration count."""
    train_df = all_examples.where("NOT held_out")
    num_examples, has_label_variance = train_df.selectExpr(
        "count(*)", "min(label) < max(label)"
    ).first()
    if has_label_variance:
        feature_columns = [*target.categories, *PLAN_COUNTS, "plan_lost"]
        stages = [
            FeatureHasher(
                inputCols=feature_columns,
                outputCol="features",
                numFeatures=hash_buckets,
            ),
            target.estimator(
                regParam=target.ridge / num_examples,
                standardization=False,
                **_CONVERGENCE_PARAMS,
            ),
        ]
    else:
        constant_prediction = train_df.first().label if num_examples else target.prior
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {constant_prediction!r}D AS prediction FROM __THIS__"
            )
        ]
    model = Pipeline(stages=stages).fit(train_df)
    model.save(model_dir)
    return model.stages[-1].summary.totalIterations if has_label_variance else 0


def score(model_dir: str, examples: DataFrame) -> DataFrame:
    """Add an ``estimate`` column with the saved model's prediction, or its positive-class probability for a classifier."""
    scored = PipelineModel.load(model_dir).transform(examples)
    estimate = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else scored["prediction"]
    )
    return scored.select(*examples.columns, estimate.alias("estimate"))


def area_under_curve(scored: DataFrame) -> float | None:
    """Return the ROC AUC of the failure predictions, or None unless both classes are present."""
    (has_both_classes,) = scored.selectExpr("min(label) < max(label)").first()
    return (
        BinaryClassificationEvaluator(rawPredictionCol="estimate", numBins=0).evaluate(
            scored
        )
        if has_both_classes
        else None
    )


def compute_mae(scored: DataFrame, all_examples: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of a baseline that predicts the training median."""
    (median,) = (
        all_examples.where("NOT held_out")
        .selectExpr("nvl(percentile_approx(label, 0.5), 0D)")
        .first()
    )
    return scored.selectExpr(
        "count(*) AS n_held_out",
        "avg(abs(estimate - label)) AS log_error",
        f"avg(abs({median!r}D - label)) AS log_error_of_median",
    )
