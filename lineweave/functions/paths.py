"""SQL expressions for normalizing and qualifying file and directory paths."""

from lineweave.functions import sql_string_list

PATH_TYPES = ("hdfs_path", "fs_path")
IS_FILE = f"type_name IN ({sql_string_list(PATH_TYPES)})"
# Directory exports are typed as storage descriptors, but are also identified by their path.
IS_LOCATION = f"type_name IN ({sql_string_list(PATH_TYPES)}, 'spark_storagedesc')"

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*:"


def normalize_path(path: str) -> str:
    """Normalize ``path``: ensure a single leading slash, drop empty and '.' segments, and resolve '..'."""
    segments = f"""aggregate(split({path}, '/'), CAST(array() AS array<string>), (kept, segment) ->
        CASE WHEN segment IN ('', '.') THEN kept
             WHEN segment = '..' THEN slice(kept, 1, greatest(size(kept) - 1, 0))
             ELSE array_append(kept, segment) END)"""
    return f"""IF(startswith({path}, '/') AND NOT endswith({path}, '/')
                  AND NOT contains({path}, '//') AND NOT contains({path}, '/.'),
                  {path}, '/' || array_join({segments}, '/'))"""


def qualified_name(
    path: str, default_fs: str = "default_fs", working_dir: str = "working_dir"
) -> str:
    """Resolve ``path`` to a URI using the application's default file system and working directory; null if invalid."""
    absolute_path = (
        f"IF(startswith({path}, '/'), {path}, nvl({working_dir}, '') || '/' || {path})"
    )
    fs_root = f"""IF({default_fs} IS NULL OR startswith({default_fs}, 'file:'),
                  'file:', {strip_trailing_slashes(default_fs)})"""
    return f"""CASE WHEN {path} IS NULL OR {path} = '' OR contains({path}, ' ') THEN NULL
                    WHEN {path} RLIKE '^{_SCHEME}' THEN {path}
                    ELSE {fs_root} || {normalize_path(absolute_path)} END"""


def type_name(uri: str) -> str:
    return f"CASE WHEN startswith({uri}, 'hdfs:') THEN 'hdfs_path' WHEN {uri} IS NOT NULL THEN 'fs_path' END"


def name(uri: str) -> str:
    """Extract the normalized, lowercase path of a URI, falling back to the whole URI if the path is empty."""
    uri_path = f"regexp_extract({uri}, '^(?:{_SCHEME})?(?://[^/?#]*)?([^?#]*)', 1)"
    return f"lower(transform(array({uri_path}), part -> IF(part = '', {uri}, {normalize_path('part')}))[0])"


def cluster_name(uri: str) -> str:
    """Extract the NameNode from an HDFS URI."""
    return f"nullif(regexp_extract({uri}, '^hdfs://([^/?#]*)', 1), '')"


def file_system(uri: str) -> str:
    """Extract the scheme and optional authority from a URI."""
    return f"regexp_extract({uri}, '^{_SCHEME}(?://[^/?#]+)?', 0)"


def strip_trailing_slashes(path: str) -> str:
    return f"trim(TRAILING '/' FROM {path})"
