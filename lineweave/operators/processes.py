"""Build processes and their lineage.

A process is a single write statement. Spark runs some statements as several nested executions; these
share a ``process_qn``, and their inputs and outputs are merged.
"""

from pyspark.sql import DataFrame

from lineweave.functions import entities, exprs, sql_string_list
from lineweave.operators import mentions
from lineweave.operators.executions import (
    PROCESS_COMMANDS,
    apply_custom_rules,
    filter_by_verdict,
)
from lineweave.plans.joins import join_skewed_to_aggregate, force_reshuffle

INPUT_KEY = ["input_type", "input_qn"]
OUTPUT_KEY = ["output_type", "output_qn"]
EDGE_KEY = [*INPUT_KEY, *OUTPUT_KEY]

_DATASET_TYPES_ARRAY = f"array({sql_string_list(mentions.DATASET_TYPES)})"

# Interactive shells all share one application name, so their processes use a label instead.
_PROCESS_NAME = "concat_ws(' ', IF(lead.app_name = 'Spark shell', 'Spark Job +', lead.app_name), lead.app_id)"


def assign_roles(datasets: DataFrame, *group_columns: str) -> DataFrame:
    """Assign the role 'input', 'output' or 'discarded' to each distinct dataset per ``group_columns``.

    An output with the same qualified name as an input would create a self-loop and is discarded,
    regardless of their types. The types under which a name is read and written are collected
    as bitmasks, so a single hash aggregation both deduplicates and detects these cycles.
    """
    type_bit = (
        f"shiftleft(1, int(array_position({_DATASET_TYPES_ARRAY}, type_name)) - 1)"
    )
    roles = """array(IF(getbit(read_as, bit) = 1, 'input', NULL),
                     IF(getbit(written_as, bit) = 1, IF(read_as = 0, 'output', 'discarded'), NULL))"""
    return (
        datasets.groupBy(*group_columns, "qualified_name")
        .agg(
            *exprs(
                f"bit_or(IF(is_input, {type_bit}, 0)) AS read_as",
                f"bit_or(IF(is_input, 0, {type_bit})) AS written_as",
            )
        )
        .selectExpr("*", f"posexplode({_DATASET_TYPES_ARRAY}) AS (bit, type_name)")
        .where("getbit(read_as | written_as, bit) = 1")
        .selectExpr(
            *group_columns, f"explode({roles}) AS role", "type_name", "qualified_name"
        )
        .where("role IS NOT NULL")
    )


def get_process_references(
    runs: DataFrame, plan_nodes: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return the unresolved read and write references of all process runs."""
    return mentions.get_all_references(
        filter_by_verdict(runs, "process"),
        plan_nodes,
        "process_qn",
        *passthrough_columns,
    )


def get_process_roles(
    runs: DataFrame, plan_nodes: DataFrame, spans: DataFrame | None = None
) -> DataFrame:
    """Return one row per process, role and dataset, joined to ``spans`` if given."""
    resolved = mentions.resolve_dataset_names(get_process_references(runs, plan_nodes))
    if spans is None:
        return assign_roles(resolved, "process_qn")
    # Role assignment reuses the join's partitioning, unless the join has to split a skewed process.
    # With a shuffle hash join, a task holds only its own processes' spans, using less memory than sorting their references.
    return assign_roles(
        join_skewed_to_aggregate(resolved, spans.hint("shuffle_hash"), "process_qn"),
        *spans.columns,
    )


def get_process_spans(runs: DataFrame) -> DataFrame:
    """Return one row per process with its application, job, earliest start time and latest end time."""
    return (
        filter_by_verdict(runs, "process")
        .groupBy("process_qn")
        .agg(
            *exprs(
                "min(started_at) AS started_at",
                "max(ended_at) AS ended_at",
                "min(app_id) AS app_id",
                "min_by(app_name, execution_id) AS job",
            )
        )
    )


def process_datasets(
    runs: DataFrame, plan_nodes: DataFrame, *span_columns: str
) -> DataFrame:
    """Return ``get_process_roles`` with the given columns of ``get_process_spans``."""
    # The verdict depends on the settings, but the command filter can be applied before the shuffle for that join.
    runs = runs.where(f"command IN ({sql_string_list(PROCESS_COMMANDS)})")
    spans = get_process_spans(runs).selectExpr("process_qn", *span_columns)
    return get_process_roles(runs, plan_nodes, spans).select(
        "process_qn", "role", *entities.ENTITY_KEY_COLUMNS, *spans.columns[1:]
    )


def lineage_edges(roles: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """Link each input of a process to each of its outputs.

    Extra columns of ``roles`` are preserved; ``spans`` supplies ``ended_at`` if ``roles`` lacks it.
    """
    inputs = roles.where("role = 'input'")
    inputs = inputs.selectExpr(
        "process_qn", "type_name AS input_type", "qualified_name AS input_qn"
    )
    outputs = roles.where("role = 'output'").drop("role")
    outputs = outputs.withColumnsRenamed(
        {"type_name": "output_type", "qualified_name": "output_qn"}
    )
    if spans is not None:
        outputs_with_end_time = join_skewed_to_aggregate(
            outputs, spans.selectExpr("process_qn", "ended_at"), "process_qn"
        )
        outputs = force_reshuffle(outputs_with_end_time, "process_qn")
    return inputs.join(outputs, "process_qn")


def extract_lineage_edges(runs: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """Return the lineage edges of all processes, each with its process's end time."""
    return lineage_edges(get_process_roles(runs, plan_nodes), get_process_spans(runs))


def dataset_edges(edges: DataFrame, *extra_aggregates: str) -> DataFrame:
    """Aggregate process-level edges into one row per pair of input and output datasets."""
    time_aggregates = "min(ended_at) AS first_seen", "max(ended_at) AS last_seen"
    return edges.groupBy(*EDGE_KEY).agg(
        *exprs("count(*) AS n_processes", *time_aggregates, *extra_aggregates)
    )


def process_entities(runs: DataFrame, roles: DataFrame) -> DataFrame:
    """Build a 'spark_process' entity for each process, with attributes from its first execution."""
    return build_entities_from_executions(filter_by_verdict(runs, "process"), roles)


def build_entities_from_executions(
    executions: DataFrame, roles: DataFrame
) -> DataFrame:
    """Build process entities from reported or logged executions already known to belong to processes."""
    first_execution = "min_by(struct(execution_id, app_id, app_name, exec_user, details, spark_plan, query_text), execution_id)"
    process_metadata = executions.groupBy("process_qn").agg(
        *exprs(f"{first_execution} AS lead", "max(ended_at) AS changed_at")
    )
    datasets = roles.groupBy("process_qn").agg(
        *exprs(
            "sort_array(collect_set(IF(role = 'input', qualified_name, NULL))) AS inputs",
            "sort_array(collect_set(IF(role = 'output', qualified_name, NULL))) AS outputs",
            "bool_or(role = 'discarded') AS had_cycle",
        )
    )
    attributes = {
        "name": _PROCESS_NAME,
        "executionId": "lead.execution_id",
        "currUser": "lead.exec_user",
        "remoteUser": "lead.exec_user",
        "details": "lead.details",
        "sparkPlanDescription": "lead.spark_plan",
        "queryText": "lead.query_text",
        "hadCycle": "had_cycle IS TRUE",
    }
    list_attributes = {
        "inputs": "nvl(inputs, array())",
        "outputs": "nvl(outputs, array())",
    }
    return process_metadata.join(datasets, "process_qn", "left").selectExpr(
        "'spark_process' AS type_name",
        "process_qn AS qualified_name",
        *entities.build_body_exprs(attributes, list_attributes),
        "changed_at",
    )


def format_for_display(stored_entities: DataFrame) -> DataFrame:
    """Flatten process entities to one column per attribute, with lists as newline-separated strings."""
    return stored_entities.selectExpr(
        "qualified_name AS process_qn",
        "attributes.name",
        "bigint(attributes.executionId) AS execution_id",
        "attributes.currUser AS curr_user",
        "attributes.remoteUser AS remote_user",
        "changed_at AS ended_at",
        r"array_join(lists.inputs, '\n') AS inputs",
        r"array_join(lists.outputs, '\n') AS outputs",
        "boolean(attributes.hadCycle) AS had_cycle",
        "attributes.details",
        "attributes.sparkPlanDescription AS spark_plan_description",
        "attributes.queryText AS query_text",
    )


def get_custom_rule_datasets(
    runs: DataFrame, plan_nodes: DataFrame, custom_rules: DataFrame
) -> DataFrame:
    """Return the datasets of runs matching custom rules. If a rule emits no process, its outputs get the role 'entity'."""
    references = mentions.get_all_references(
        apply_custom_rules(runs, custom_rules), plan_nodes, "command", "emits_process"
    )
    resolved = mentions.resolve_dataset_names(
        references.where("emits_process OR NOT is_input")
    )
    return assign_roles(
        resolved, "execution_id", "command", "emits_process"
    ).selectExpr(
        "execution_id",
        "IF(emits_process, role, 'entity') AS role",
        "type_name",
        "qualified_name",
        "command",
    )


def get_view_sources(runs: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """Return the sources of each persisted view's latest definition, flagging those that are also views."""
    definitions = filter_by_verdict(runs, "process").where(
        "command = 'CreateViewCommand'"
    )
    views = (
        mentions.get_output_datasets(definitions, "ended_at")
        .groupBy(*entities.ENTITY_KEY_COLUMNS)
        .agg(*exprs("max(struct(ended_at AS defined_at, execution_id)) AS latest"))
    )
    latest_definitions = views.selectExpr(
        "type_name AS view_type", "qualified_name AS view_qn", "latest.*"
    )
    sources = (
        mentions.get_input_datasets(definitions, plan_nodes)
        .distinct()
        .join(latest_definitions, "execution_id")
        .where("type_name != view_type OR qualified_name != view_qn")
    )
    return join_skewed_to_aggregate(
        sources, views, entities.ENTITY_KEY_COLUMNS, "left"
    ).selectExpr(
        "view_type",
        "view_qn",
        "type_name AS source_type",
        "qualified_name AS source_qn",
        "latest IS NOT NULL AS source_is_view",
        "execution_id",
        "defined_at",
    )
