"""SQL expressions for formatting maps and parsing JSON."""

# Accept only standard JSON, with no practical limit on nesting depth or string length.
_JSON_OPTIONS = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                        'maxNestingDepth', '{2**31 - 1}', 'maxStringLen', '{2**31 - 1}')"""


def format_map_entries(mapping: str) -> str:
    """Format a map as ``key=value;...`` sorted by key. A null value yields only the key; a null map yields ''."""
    pairs = f"transform(sort_array(map_entries({mapping})), e -> concat_ws('=', e.key, e.value))"
    return f"concat_ws(';', {pairs})"


def format_writer_options(options: str) -> str:
    """Format writer options in Spark's ``[key=value, ...]`` style, or return null if there are none."""
    pairs = f"transform(sort_array(map_entries({options})), e -> e.key || '=' || nvl(e.value, 'null'))"
    return f"IF(size({options}) > 0, '[' || array_join({pairs}, ', ') || ']', NULL)"


def parse_json_object(text: str, fields: str) -> str:
    """Parse ``text`` into a struct of ``fields``, or null unless it is exactly one complete JSON object.

    ``from_json`` stops at the end of the first object and ignores trailing content. Wrapping the text
    as the first element of an array forces the parser to consume all of it.
    """
    parsed = f"from_json('[' || {text} || ',null]', 'array<struct<{fields}>>', {_JSON_OPTIONS})"
    validated = (
        f"filter(array({parsed}), pair -> size(pair) = 2 AND get(pair, 1) IS NULL)"
    )
    return f"get(get({validated}, 0), 0)"
