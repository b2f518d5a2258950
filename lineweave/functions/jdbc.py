"""SQL expressions for parsing JDBC URLs and naming JDBC tables."""

# Supported subprotocols (the part of the URL after 'jdbc:').
DIALECTS = (
    "db2",
    "derby",
    "mariadb",
    "mysql",
    "oracle",
    "postgresql",
    "sqlserver",
    "teradata",
)
UNSUPPORTED = "unsupported"


def dialect(url: str) -> str:
    cases = " ".join(
        f"WHEN {_matches_dialect(url, name)} THEN '{name}'" for name in DIALECTS
    )
    return f"CASE {cases} ELSE '{UNSUPPORTED}' END"


def database_name(url: str) -> str:
    """Extract the database name from a JDBC URL, or '' if it is missing or the dialect is unsupported."""
    after_slash = f"substring_index({url}, '/', -1)"
    after_colon = f"substring_index({url}, ':', -1)"
    return f"""CASE
        WHEN {_matches_dialect(url, "db2", "mariadb", "mysql", "postgresql")}
            THEN substring_index({after_slash}, '?', 1)
        WHEN {_matches_dialect(url, "derby")}
            THEN substring_index(IF(contains({url}, '/'), {after_slash}, {after_colon}), ';', 1)
        WHEN {_matches_dialect(url, "oracle")} THEN {after_colon}
        WHEN {_matches_dialect(url, "sqlserver")} THEN regexp_extract({url}, ';databaseName=([^;]*)', 1)
        WHEN {_matches_dialect(url, "teradata")} THEN regexp_extract({url}, '/DATABASE=([^/]*)', 1)
        ELSE '' END"""


def qualified_name(url: str, dbtable: str) -> str:
    """Build a lowercase ``database.table`` name. The host is omitted, so names can collide across servers."""
    return f"lower({database_name(url)} || '.' || nvl({dbtable}, ''))"


def _matches_dialect(url: str, *dialects: str) -> str:
    return " OR ".join(f"startswith({url}, 'jdbc:{name}')" for name in dialects)
