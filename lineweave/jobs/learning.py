"""Jobs that train and apply machine learning models on the metadata."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from lineweave.functions import quoted
from lineweave.functions.tables import IS_TABLE
from lineweave.jobs.inputs import Inputs
from lineweave.models import access, domains, forecasts, lost_lineage, owners
from lineweave.operators import processes, structure
from lineweave.operators.graph import DatasetGraph
from lineweave.plans.staging import materialize
from lineweave.sources.warehouse import Warehouse

# Clamp log-scale predictions so that extrapolated durations stay positive and finite.
_LOG_SECONDS_LIMIT = 30


def failure_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    held_out_days: int = 7,
    hash_buckets: int = forecasts.HASH_BUCKETS,
) -> DataFrame:
    """Train and save a failure classifier, score the most recent days as a holdout set, and publish its AUC."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    examples = forecasts.build_examples(
        forecasts.FAILURE, inputs["executions"], inputs["plan_nodes"], held_out_days
    )
    scored, model_metadata = _train_and_score(
        "failure_risk", forecasts.FAILURE, examples, warehouse, hash_buckets
    )
    auc = forecasts.area_under_curve(scored)
    warehouse.publish(
        failure_risk_report=scored.selectExpr(
            "count(*) AS n_held_out",
            "count_if(label = 1) AS n_failed",
            f"double({'NULL' if auc is None else auc}) AS area_under_curve",
            *model_metadata,
        )
    )
    return scored.selectExpr("execution_id", "label = 1 AS failed", "estimate AS risk")


def duration_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    held_out_days: int = 7,
    hash_buckets: int = forecasts.HASH_BUCKETS,
) -> DataFrame:
    """Train and save a duration model, score the most recent days as a holdout set, and publish its MAE."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    examples = forecasts.build_examples(
        forecasts.LOG_SECONDS, inputs["executions"], inputs["plan_nodes"], held_out_days
    )
    scored, model_metadata = _train_and_score(
        "duration_forecast", forecasts.LOG_SECONDS, examples, warehouse, hash_buckets
    )
    warehouse.publish(
        duration_forecast_report=forecasts.compute_mae(scored, examples).selectExpr(
            "*", *model_metadata
        )
    )
    return scored.selectExpr(
        "execution_id",
        "duration_ns / 1e9 AS actual_seconds",
        f"exp(least(greatest(estimate, -{_LOG_SECONDS_LIMIT}), {_LOG_SECONDS_LIMIT})) AS predicted_seconds",
    )


def owner_suggestions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest an owner for every crawled table, and publish the accuracy against known owners."""
    inputs = Inputs(spark, input_dir)
    suggestions = materialize(
        owners.suggest_owners(
            inputs["catalog_tables"], inputs.runs, inputs["plan_nodes"]
        )
    )
    Warehouse(spark, output_dir).publish(
        owner_suggestions_report=owners.evaluate_suggestions(suggestions)
    )
    return suggestions


def data_domains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster tables into densely connected data domains, using only the lineage graph."""
    inputs = Inputs(spark, input_dir)
    roles = processes.get_process_roles(inputs.runs, inputs["plan_nodes"]).where(
        IS_TABLE
    )
    graph = DatasetGraph(processes.lineage_edges(roles).drop("process_qn"))
    return structure.name_groups(
        domains.find_domains(graph.edges), graph.nodes, "domain"
    )


def unusual_access(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank reads and exports that are anomalous for their user or job, for review by data stewards."""
    inputs = Inputs(spark, input_dir)
    return access.score_unusual_access(inputs.runs, inputs["plan_nodes"])


def lost_lineage_suggestions(
    spark: SparkSession, input_dir: str, min_confidence: float = 0.5
) -> DataFrame:
    """Suggest likely lineage edges where plans are missing or have unrecognized leaf nodes."""
    inputs = Inputs(spark, input_dir)
    return lost_lineage.suggest_missing_edges(
        inputs.runs, inputs["plan_nodes"], min_confidence
    )


def _train_and_score(
    name: str,
    target: forecasts.Target,
    examples: DataFrame,
    warehouse: Warehouse,
    hash_buckets: int,
) -> tuple[DataFrame, list[str]]:
    """Train and save a model; return the scored holdout set and SQL expressions for the model's metadata."""
    model_dir = f"{warehouse.folder}/models/{name}-{uuid.uuid4().hex[:12]}"
    iterations = forecasts.train(target, examples, model_dir, hash_buckets)
    scored = materialize(forecasts.score(model_dir, examples.where("held_out")))
    return scored, [
        f"{iterations} AS n_iterations",
        f"{quoted(model_dir)} AS model_dir",
    ]
