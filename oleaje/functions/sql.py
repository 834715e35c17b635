"""Helpers to write Spark SQL expression text.

Large generated expressions (rule sums, per-hit text scans) are written as SQL
text and parsed once with ``F.expr``: building them call by call through the
DataFrame API costs one round trip to the JVM per node.
"""

from __future__ import annotations


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding exactly ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted_name(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"
