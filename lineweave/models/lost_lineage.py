"""Infer missing inputs for processes whose plans are missing, malformed or contain unknown leaf types.

There are two sources of evidence: names in the statement's free text, and the inputs of other processes
that wrote the same output. The confidence of each evidence combination is calibrated on processes with
complete plans, by comparing the same evidence with their actual inputs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions import exprs, hbase
from lineweave.functions.entities import ENTITY_KEY_COLUMNS
from lineweave.operators import mentions, processes
from lineweave.operators.executions import filter_by_verdict
from lineweave.operators.plan_nodes import find_plan_defects
from lineweave.operators.processes import EDGE_KEY, INPUT_KEY, OUTPUT_KEY
from lineweave.operators.quarantine import find_skipped_leaves
from lineweave.operators.settings import NAMING_COLUMNS
from lineweave.plans.joins import join_skewed_to_aggregate
from lineweave.plans.staging import run_concurrently, materialize

_NAME_IN_TEXT = r"r'(?iU)\b(?:FROM|JOIN|Relation|Scan)\s+((?:[\w:]+\.)*+[\w:]++)(?!\.)'"
_SHARE_BANDS = 4


def suggest_missing_edges(
    runs: DataFrame, plan_nodes: DataFrame, min_confidence: float
) -> DataFrame:
    """Return likely edges missing from the harvested lineage, with their ``gap`` and ``evidence``.

    Every input that a process with complete plans read for an output is a candidate for all writers of
    that output. To limit join fan-out, these pairs are counted per input and only expanded when they
    meet ``min_confidence``.
    """
    process_runs = filter_by_verdict(runs, "process").where("input_rule = 'leaves'")
    writes, inputs, edge_history, text_matches = _gather_evidence(
        process_runs, plan_nodes
    )
    # Safe to broadcast: there are at most 2 * 2 * (_SHARE_BANDS + 1) evidence combinations.
    confidence_lookup = F.broadcast(
        materialize(
            _estimate_confidence(edge_history, text_matches).where(
                f"confidence >= {min_confidence}"
            )
        )
    )
    text_candidates = text_matches.where("gap IS NOT NULL").selectExpr(
        "*", _situation_struct("true", "readers", "writers")
    )
    history_candidates = (
        edge_history.selectExpr("*", "explode(array(true, false)) AS has_text")
        .selectExpr("*", _situation_struct("false", "readers", "writers"))
        .join(confidence_lookup, "situation")
        .join(writes.where("gap IS NOT NULL"), [*OUTPUT_KEY, "has_text"])
        .join(text_matches, ["process_qn", *EDGE_KEY], "left_anti")
    )
    evidence_expr = "concat_ws('+', IF(situation.in_text, 'text', NULL), IF(readers > 0, 'history', NULL)) AS evidence"
    columns = "process_qn", *EDGE_KEY, "gap", evidence_expr, "confidence"
    suggestions = (
        text_candidates.join(confidence_lookup, "situation")
        .selectExpr(*columns)
        .union(history_candidates.selectExpr(*columns))
    )
    return suggestions.join(inputs, ["process_qn", *INPUT_KEY], "left_anti").select(
        *suggestions.columns
    )


def _situation_struct(in_text: str, reader_count: str, writer_count: str) -> str:
    band_expr = (
        f"nvl(ceil(try_divide({reader_count}, {writer_count}) * {_SHARE_BANDS}), 0)"
    )
    return f"struct(has_text, {in_text} AS in_text, {band_expr} AS band) AS situation"


def _estimate_confidence(edge_history: DataFrame, text_matches: DataFrame) -> DataFrame:
    """Estimate candidate precision per evidence combination (``situation``) from processes with complete plans."""
    history_counts_expr = """stack(4,
        true, 1, readers_with_text, true, 0, writers_with_text - readers_with_text,
        false, 1, readers - readers_with_text, false, 0, writers - writers_with_text - readers + readers_with_text
    ) AS (has_text, is_real, n)"""
    # A candidate that also appears in the text moves from the history-only count to the text count.
    text_counts_expr = "stack(2, 1, true, -int(readers IS NOT NULL), false)"
    return (
        edge_history.selectExpr(
            "readers", "writers", history_counts_expr, "false AS in_text"
        )
        .union(
            text_matches.where("gap IS NULL").selectExpr(
                "readers", "writers", "has_text", "nvl(is_real, 0)", text_counts_expr
            )
        )
        .where("n != 0")
        # Leave-one-out: exclude each process from its own history, so it is scored like one with a lineage gap.
        .selectExpr(
            _situation_struct("in_text", "readers - is_real", "writers - 1"),
            "n",
            "n * is_real AS hits",
        )
        .union(
            text_matches.selectExpr(
                _situation_struct("true", "readers", "writers"), "0", "0"
            )
        )
        .groupBy("situation")
        .agg(*exprs("(sum(hits) + 0.5D) / (sum(n) + 1) AS confidence"))
    )


def _gather_evidence(
    process_runs: DataFrame, plan_nodes: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return the writes and harvested inputs of all processes, the edge history, and the candidates found in text."""
    references = mentions.resolve_dataset_names(
        processes.get_process_references(process_runs, plan_nodes)
    )
    references, gaps, identifiers = run_concurrently(
        process_runs.sparkSession,
        lambda: materialize(
            references.selectExpr(
                "process_qn", "is_input", "kind", "item", *ENTITY_KEY_COLUMNS
            )
        ),
        lambda: materialize(_find_lineage_gaps(process_runs, plan_nodes)),
        lambda: materialize(_extract_names_from_text(process_runs)),
    )
    roles = materialize(processes.assign_roles(references, "process_qn"))
    inputs = (
        roles.where("role = 'input'")
        .select("process_qn", *ENTITY_KEY_COLUMNS)
        .toDF("process_qn", *INPUT_KEY)
    )
    outputs = (
        roles.where("role = 'output'")
        .select("process_qn", *ENTITY_KEY_COLUMNS)
        .toDF("process_qn", *OUTPUT_KEY)
    )
    processes_with_text = identifiers.selectExpr(
        "process_qn", "true AS has_text"
    ).distinct()
    writes = join_skewed_to_aggregate(
        outputs,
        gaps.join(processes_with_text, "process_qn", "full"),
        "process_qn",
        "left",
    )
    writes = materialize(writes.fillna({"has_text": False}))
    edge_history = materialize(_compute_edge_history(writes, inputs))
    text_matches = (
        _match_tables_in_text(writes, roles, identifiers)
        .unionByName(
            _match_historical_inputs(writes, edge_history, references, identifiers)
        )
        .where("input_qn != output_qn")
        .distinct()
        .join(edge_history, EDGE_KEY, "left")
        .join(
            inputs.selectExpr("*", "1 AS is_real"), ["process_qn", *INPUT_KEY], "left"
        )
    )
    return writes, inputs, edge_history, materialize(text_matches)


def _find_lineage_gaps(process_runs: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """Find processes whose plans may be missing inputs, with one reason per process."""
    reasons = find_plan_defects(process_runs, plan_nodes).selectExpr(
        "execution_id", "defect AS gap"
    )
    reasons = reasons.union(
        find_skipped_leaves(process_runs, plan_nodes).select("execution_id", "reason")
    )
    process_executions = process_runs.select("execution_id", "process_qn").distinct()
    return (
        process_executions.join(reasons, "execution_id")
        .groupBy("process_qn")
        .agg(*exprs("min(gap) AS gap"))
    )


def _extract_names_from_text(process_runs: DataFrame) -> DataFrame:
    """Extract the distinct identifiers that follow FROM, JOIN, Relation or Scan in each process's text fields."""
    text_expr = r"replace(concat_ws('\n', query_text, details, spark_plan), '`', '')"
    identifiers_expr = f"explode(array_distinct(regexp_extract_all({text_expr}, {_NAME_IN_TEXT}, 1))) AS word"
    return process_runs.selectExpr(
        "process_qn", "session_db", *NAMING_COLUMNS, identifiers_expr
    ).distinct()


def _match_tables_in_text(
    writes: DataFrame, roles: DataFrame, identifiers: DataFrame
) -> DataFrame:
    """Return candidate edges for identifiers that resolve to a table referenced by any process."""
    table_references = identifiers.selectExpr(
        "*",
        "'table' AS kind",
        r"try_element_at(split(word, r'\.'), -2) AS container",
        "substring_index(word, '.', -1) AS item",
    )
    known_tables = join_skewed_to_aggregate(
        mentions.resolve_dataset_names(table_references),
        roles.select(*ENTITY_KEY_COLUMNS).distinct(),
        ENTITY_KEY_COLUMNS,
        "left_semi",
    )
    candidate_inputs = known_tables.selectExpr(
        "process_qn", "type_name AS input_type", "qualified_name AS input_qn"
    )
    return writes.join(candidate_inputs, "process_qn")


def _compute_edge_history(writes: DataFrame, inputs: DataFrame) -> DataFrame:
    """For each edge, count the processes with complete plans that wrote its output, and how many of them read its input."""
    complete_writes = writes.where("gap IS NULL")
    writer_counts = complete_writes.groupBy(*OUTPUT_KEY).agg(
        *exprs("count(*) AS writers", "count_if(has_text) AS writers_with_text")
    )
    reads = complete_writes.join(inputs, "process_qn")
    reader_counts = reads.groupBy(*EDGE_KEY).agg(
        *exprs("count(*) AS readers", "count_if(has_text) AS readers_with_text")
    )
    return join_skewed_to_aggregate(reader_counts, writer_counts, OUTPUT_KEY)


def _match_historical_inputs(
    writes: DataFrame,
    edge_history: DataFrame,
    references: DataFrame,
    identifiers: DataFrame,
) -> DataFrame:
    """Match each write's identifiers to the plan names of JDBC and HBase tables previously read for its output."""
    external_table_names = (
        references.where("kind IN ('jdbc', 'hbase')")
        .groupBy(*exprs("type_name AS input_type", "qualified_name AS input_qn"))
        .agg(
            *exprs(
                f"min(IF(kind = 'jdbc', lower(item), {hbase.name(hbase.table('item'))})) AS word"
            )
        )
    )
    write_identifiers = writes.join(
        identifiers.selectExpr("process_qn", "lower(word) AS word"), "process_qn"
    )
    return write_identifiers.join(
        join_skewed_to_aggregate(edge_history, external_table_names, INPUT_KEY),
        [*OUTPUT_KEY, "word"],
    ).select(*writes.columns, *INPUT_KEY)
