"""Common schema for all stored entities.

In addition to its key, an entity has scalar ``attributes``, collection attributes in ``lists`` and
``maps``, and ``relations`` to other entities. Null attributes are omitted.
"""

from collections.abc import Mapping

from lineweave.functions import quoted

ENTITY_KEY_COLUMNS = ["type_name", "qualified_name"]
ENTITY_BODY_COLUMNS = ["attributes", "lists", "maps", "relations"]

RELATIONS_TYPE = "array<struct<rel: string, type_name: string, qualified_name: string>>"


def build_body_exprs(
    attributes: Mapping[str, str],
    lists: Mapping[str, str] | None = None,
    maps: Mapping[str, str] | None = None,
    relations: str = "array()",
) -> list[str]:
    """Build the select expressions for an entity body from mappings of attribute name to SQL expression."""
    return [
        f"{non_null_map(attributes)} AS attributes",
        f"{non_null_map(lists or {}, 'array<string>')} AS lists",
        f"{non_null_map(maps or {}, 'map<string, string>')} AS maps",
        f"CAST({relations} AS {RELATIONS_TYPE}) AS relations",
    ]


def non_null_map(values: Mapping[str, str], value_type: str = "string") -> str:
    """Build a map from named expressions, omitting null values."""
    if not values:
        return f"CAST(map() AS map<string, {value_type}>)"
    pairs = ", ".join(
        f"{quoted(key)}, CAST({value} AS {value_type})" for key, value in values.items()
    )
    return f"map_filter(map({pairs}), (k, v) -> v IS NOT NULL)"


def relation_struct(rel: str, type_name: str, qualified_name: str) -> str:
    return f"named_struct('rel', '{rel}', 'type_name', '{type_name}', 'qualified_name', {qualified_name})"
