"""Derive collection and dataset naming options from application settings."""

from pyspark.sql import DataFrame

from lineweave.sources.schemas import SCHEMAS

# JDBC driver class that Hive uses for an embedded (in-process) metastore.
EMBEDDED_METASTORE = "org.apache.derby.jdbc.EmbeddedDriver"

# Settings columns required by the dataset naming expressions in `functions`.
NAMING_COLUMNS = [
    "catalog_mode",
    "catalog_key",
    "case_sensitive",
    "cluster_name",
    "default_fs",
    "working_dir",
]

_CATALOG_MODE = f"""
    CASE WHEN hive_enabled IS NOT TRUE THEN 'in_memory'
         WHEN trim(metastore_uris) != '' THEN 'remote'
         WHEN jdo_driver = '{EMBEDDED_METASTORE}' THEN 'embedded'
         ELSE 'local' END"""

# Application-scoped catalogs (in-memory or embedded) are keyed by application id.
_CATALOG_KEY = f"""
    CASE {_CATALOG_MODE} WHEN 'remote' THEN trim(metastore_uris)
                         WHEN 'local' THEN nvl(jdo_url, 'null')
                         ELSE app_id END"""


def resolve_application_catalogs(app_settings: DataFrame) -> DataFrame:
    """Add each application's catalog mode and key, and whether collection is enabled."""
    return app_settings.selectExpr(
        "*",
        f"{_CATALOG_MODE} AS catalog_mode",
        f"{_CATALOG_KEY} AS catalog_key",
        "enabled IS NOT FALSE AS collecting",
    )


def with_settings(df: DataFrame, app_settings: DataFrame) -> DataFrame:
    """Add the settings and catalog of each row's application; unmatched applications get null settings."""
    return resolve_application_catalogs(
        df.join(app_settings.selectExpr(*SCHEMAS["app_settings"]), "app_id", "left")
    )
