"""Classify executions to determine which are harvested and which rule applies.

A rule specifies how to find a command's inputs and output. The built-in rules below and the
rows of a user-defined rule table are handled by the same code in ``operators.mentions``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from lineweave.functions import sql_string_list
from lineweave.operators.settings import with_settings


class CommandRule(NamedTuple):
    input_rule: str
    output_rule: str
    emits_process: bool = True


# Rules for Spark's write commands, keyed by class name.
RULES = {
    "InsertIntoHiveTable": CommandRule("leaves", "table"),
    "InsertIntoHadoopFsRelationCommand": CommandRule("leaves", "table_or_path"),
    "InsertIntoDataSourceCommand": CommandRule("leaves", "any_relation"),
    "SaveIntoDataSourceCommand": CommandRule("leaves", "jdbc_only"),
    "WriteToDataSourceV2Exec": CommandRule("leaves", "path_and_partitions"),
    "InsertIntoHiveDirCommand": CommandRule("leaves", "path"),
    "InsertIntoDataSourceDirCommand": CommandRule("leaves", "storage"),
    "CreateHiveTableAsSelectCommand": CommandRule("leaves", "table"),
    "CreateDataSourceTableAsSelectCommand": CommandRule("leaves", "table"),
    "CreateViewCommand": CommandRule("leaves", "table"),
    "CreateTableLikeCommand": CommandRule("source_table", "table"),
    "LoadDataCommand": CommandRule("source_path", "table"),
    "CreateTableCommand": CommandRule("leaves", "table", emits_process=False),
    "CreateDataSourceTableCommand": CommandRule("leaves", "table", emits_process=False),
}
PROCESS_COMMANDS = [command for command, rule in RULES.items() if rule.emits_process]

_VERDICT = f"""
    CASE WHEN NOT collecting THEN 'disabled'
         WHEN status != 'SUCCEEDED' THEN 'failed'
         WHEN is_streaming THEN 'streaming'
         WHEN command IS NULL THEN 'read_only'
         WHEN command = 'CreateViewCommand' AND NOT view_type <=> 'PersistedView' THEN 'temp_view'
         WHEN command = 'InsertIntoHiveDirCommand' AND nvl(out_path, '') = '' THEN 'empty_location'
         WHEN command IN ({sql_string_list(PROCESS_COMMANDS)}) THEN 'process'
         WHEN command IN ({sql_string_list(RULES)}) THEN 'entity_only'
         ELSE 'unknown_command' END"""


def classify_executions(executions: DataFrame, app_settings: DataFrame) -> DataFrame:
    """Return *runs*: executions enriched with settings, verdict, rules, start time and process qualified name.

    Duplicate rows are preserved; downstream operators deduplicate after selecting the columns they need.
    """
    return with_settings(executions, app_settings).selectExpr(
        "*",
        f"{_VERDICT} AS verdict",
        "collecting AND status = 'SUCCEEDED' AND NOT is_streaming AS tracked",
        f"{_rule_field_expr('input_rule')} AS input_rule",
        f"{_rule_field_expr('output_rule')} AS output_rule",
        "app_id || '.' || nvl(root_execution_id, execution_id) AS process_qn",
        "timestamp_micros(unix_micros(ended_at) - greatest(duration_ns, 0) DIV 1000) AS started_at",
    )


def prune_command_runs(runs: DataFrame) -> DataFrame:
    """Filter to tracked command runs and drop the large text columns, which edges and quarantine don't need."""
    return runs.where("tracked AND command IS NOT NULL").drop(
        "details", "spark_plan", "query_text"
    )


def filter_by_verdict(runs: DataFrame, *verdicts: str) -> DataFrame:
    """Return tracked runs with one of the given verdicts. The ``tracked`` filter enables predicate pushdown."""
    return runs.where(f"tracked AND verdict IN ({sql_string_list(verdicts)})")


def apply_custom_rules(runs: DataFrame, custom_rules: DataFrame) -> DataFrame:
    """Join runs whose command has no built-in rule to the matching user-defined rule."""
    rules = custom_rules.selectExpr(
        "command",
        "input_rule",
        "IF(output_rule IN ('table', 'path'), output_rule, 'none') AS output_rule",
        "emits_process",
    )
    return (
        filter_by_verdict(runs, "unknown_command")
        .drop("input_rule", "output_rule")
        .join(rules, "command")
    )


def _rule_field_expr(field: str) -> str:
    default = getattr(CommandRule("leaves", "none"), field)
    values = {command: getattr(rule, field) for command, rule in RULES.items()}
    cases = " ".join(
        f"WHEN '{command}' THEN '{v}'" for command, v in values.items() if v != default
    )
    return f"CASE command {cases} ELSE '{default}' END"
