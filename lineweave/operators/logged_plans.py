"""Flatten the plan trees in Spark event logs into arrays and rows of nodes."""

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lineweave.functions import evaluate_once
from lineweave.operators import eventlog

_NODES_TYPE = """array<struct<node_no: int, parent_no: int, depth: int, node_name: string,
                              simple_string: string, location: string, is_leaf: boolean>>"""

# Patterns for a command's arguments and relations in the numbered blocks of a plan description.
_COMMAND_BLOCK = r"r'(?s)\n\(2\) \w+\nArguments: (.*?)\s*(?:\n\(3\) |\z)'"
_RELATION_BLOCK = r"r'\) (?:Logical|HiveTable)Relation\nArguments: .*?(`spark_catalog`\.`[^`]*`\.`[^`]*`)'"
_TABLE_WITHOUT_CATALOG = r"r'(?<![^ ])`[^`]*`\.`[^`]*`(?!\.)'"


def extract_logged_plans(
    log: DataFrame, *start_fields: str, stock_logs: bool = False, wanted: str = "true"
) -> DataFrame:
    """Return the logged executions with their plan ``nodes`` as a preorder array, empty if there is no plan.

    A start event's ``line`` that fails the ``wanted`` predicate is neither shuffled nor flattened, and
    is treated as having no plan. For ``stock_logs``, see ``_normalize_stock_plans``.
    """
    fields = dict.fromkeys(
        [*start_fields, "physicalPlanDescription"] if stock_logs else start_fields
    )
    plans = (
        eventlog.with_outcome(
            eventlog.pair_starts_and_ends(log, *fields, keep_line=wanted)
        )
        .withColumn("nodes", _flatten_plan_tree("start.line"))
        .withColumn("nodes", F.expr(evaluate_once("nodes")))
    )
    return _normalize_stock_plans(plans) if stock_logs else plans


def plan_nodes(plans: DataFrame) -> DataFrame:
    """Explode the output of ``extract_logged_plans`` into one row per plan node."""
    return plans.selectExpr(*eventlog.EXECUTION_KEY, "inline(nodes)")


def _normalize_stock_plans(plans: DataFrame) -> DataFrame:
    """Normalize plans logged by unmodified Spark, moving each command and its references to the root.

    Spark wraps a command in an adaptive node if its query shuffles. For commands that run no query
    of their own, it prints arguments and relations only in the plan description. Only each node's
    ``node_name``, ``simple_string`` and ``location`` are kept.
    """
    description = "start.physicalPlanDescription"
    arguments = f"regexp_extract({description}, {_COMMAND_BLOCK}, 1)"
    arguments = (
        f"regexp_replace({arguments}, {_TABLE_WITHOUT_CATALOG}, '`spark_catalog`.$0')"
    )
    command = _node_struct_expr(
        "nodes[0].node_name", f"concat_ws(' ', nodes[0].node_name, {arguments})"
    )
    scan = _node_struct_expr("'Scan table ' || replace(name, '`', '')")
    scans = f"transform(regexp_extract_all({description}, {_RELATION_BLOCK}), name -> {scan})"
    unwrapped = "filter(nodes, n -> NOT n.node_name <=> 'AdaptiveSparkPlan')"
    pruned_node = _node_struct_expr("n.node_name", "n.simple_string", "n.location")
    is_name_only = f"size(nodes) = 1 AND nodes[0].simple_string = nodes[0].node_name AND {description} IS NOT NULL"
    plans = plans.withColumn(
        "nodes", F.expr(f"transform({unwrapped}, n -> {pruned_node})")
    )
    return plans.withColumn(
        "nodes",
        F.expr(
            evaluate_once(f"IF({is_name_only}, array({command}) || {scans}, nodes)")
        ),
    )


def _node_struct_expr(
    name: str, simple_string: str = "NULL", location: str = "NULL"
) -> str:
    return f"named_struct('node_name', {name}, 'simple_string', string({simple_string}), 'location', string({location}))"


def _flatten_plan_tree(line_column: str) -> Column:
    """Flatten the plan tree in a Python Arrow UDF, since a schema can't describe a tree of arbitrary depth.

    The helpers are nested so that they are serialized with the task and executors don't need this package.
    """

    def get_field(node: object, name: str, expected_type: type) -> object:
        value = node.get(name) if isinstance(node, dict) else None
        return value if isinstance(value, expected_type) else None

    def get_utf8(node: object, name: str) -> bytes | None:
        value = get_field(node, name, str)
        # JSON can contain unpaired surrogates, which can't be encoded as UTF-8.
        return None if value is None else value.encode(errors="replace")

    def parse_json_iteratively(line: str) -> object:
        """Parse valid JSON that exceeds Python's recursion limit. Non-string scalars become None."""
        stack = [[]]
        for token in re.findall(
            r'"(?:[^"\\]++|\\.)*+"|[\[\]{}]|[^\s,:\[\]{}"]++', line
        ):
            if token in ("[", "{"):
                stack.append([])
            elif token in ("]", "}"):
                items = stack.pop()
                stack[-1].append(
                    items if token == "]" else dict(zip(items[::2], items[1::2]))
                )
            else:
                stack[-1].append(json.loads(token) if token.startswith('"') else None)
        return stack[0][0]

    def parse_nodes_preorder(line: str | None) -> list[tuple]:
        try:
            event = json.loads(line or "{}")
        except RecursionError:
            event = parse_json_iteratively(line)
        except ValueError:
            event = {}
        nodes = []
        stack = [(event.get("sparkPlanInfo"), None, 0)]
        while stack:
            node, parent_no, depth = stack.pop()
            if isinstance(node, dict):
                node_no, children = len(nodes), get_field(node, "children", list) or []
                text_fields = (
                    get_utf8(node, "nodeName"),
                    get_utf8(node, "simpleString"),
                    get_utf8(node.get("metadata"), "Location"),
                )
                nodes.append((node_no, parent_no, depth, *text_fields, not children))
                stack.extend(
                    (child, node_no, depth + 1) for child in reversed(children)
                )
        return nodes

    nodes_type = DataType.fromDDL(_NODES_TYPE)
    arrow_type = to_arrow_type(nodes_type)

    def flatten(lines: pa.Array) -> pa.Array:
        return pa.array(
            [parse_nodes_preorder(line) for line in lines.to_pylist()], arrow_type
        )

    return F.arrow_udf(flatten, nodes_type)(line_column)
