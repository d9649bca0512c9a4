"""Helpers that spell values and patterns as Spark SQL text."""

from __future__ import annotations

import re

_REGEX_SPECIAL = re.compile(r"([\\^$.|?*+()\[\]{}])")


def sql_literal(value: str) -> str:
    """A Spark SQL string literal holding exactly ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def regex_quote(value: str) -> str:
    """Escape the characters of ``value`` that are special in a Java regex."""
    return _REGEX_SPECIAL.sub(r"\\\1", value)


def alternation(values) -> str:
    """A non-capturing group matching any of ``values`` literally, in order."""
    return "(?:" + "|".join(regex_quote(v) for v in values) + ")"
