"""Translate DuckDB SQL expressions to Spark SQL.

Only three constructs that are common in computed columns are rewritten. Any other syntax that
Spark does not support is reported during configuration validation.
"""

import re

from facetry.functions.text import quote

# Match string literals first so their contents are not mistaken for SQL syntax.
_DIALECT_PATTERN = re.compile(
    r"""(?P<text>'(?:[^']|'')*')
    | \b(?P<function>concat|starts_with)\s*\(
    | (?P<name>"(?:[^"]|"")*"|\w+)(?:\[(?P<first>\d*):(?P<last>\d*)\])?""",
    re.VERBOSE | re.IGNORECASE,
)

# DuckDB's concat skips nulls, whereas Spark's returns null.
_FUNCTION_REWRITES = {"concat": "concat_ws('', ", "starts_with": "startswith("}


def from_duckdb(expression: str) -> str:
    """Rewrite ``concat``, ``starts_with`` and ``name[first:last]`` slices as Spark SQL.

    Quoted identifiers and string literals are requoted because Spark interprets double quotes
    and backslashes differently.
    """
    return _DIALECT_PATTERN.sub(_rewrite_match, expression)


def _rewrite_match(found: re.Match) -> str:
    if found["text"]:
        return (
            "'" + found["text"][1:-1].replace("\\", "\\\\").replace("''", "\\'") + "'"
        )
    if found["function"]:
        return _FUNCTION_REWRITES[found["function"].lower()]
    identifier = found["name"]
    if identifier.startswith('"'):
        identifier = quote(identifier[1:-1].replace('""', '"'))
    if found["first"] is None:
        return identifier
    start = max(int(found["first"] or 1), 1)
    length_arg = f", {int(found['last']) - start + 1}" if found["last"] else ""
    return f"substring({identifier}, {start}{length_arg})"
