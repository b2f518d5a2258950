"""SQL expressions that derive HBase table names from a relation's JSON 'catalog' option."""

from lineweave.functions import tables, text


def table(catalog_json: str) -> str:
    """Parse the catalog option into a struct of namespace and name, or null if the JSON is malformed."""
    return (
        text.parse_json_object(
            catalog_json, "table: struct<namespace: string, name: string>"
        )
        + ".table"
    )


def name(table_struct: str) -> str:
    return f"lower({table_struct}.name)"


def uri(table_struct: str) -> str:
    return f"{_namespace(table_struct)} || ':' || {name(table_struct)}"


def qualified_name(table_struct: str) -> str:
    """Build ``namespace:table@cluster``, stripping any namespace prefix from the name. Null if the name is null."""
    unqualified_name = f"regexp_replace({name(table_struct)}, '^[^:]*:', '')"
    return f"{_namespace(table_struct)} || ':' || {unqualified_name} || {tables.CLUSTER_SUFFIX}"


def _namespace(table_struct: str) -> str:
    return f"lower(nvl({table_struct}.namespace, 'default'))"
