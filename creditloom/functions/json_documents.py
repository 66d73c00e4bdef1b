"""Parse JSON files that may have been truncated by an incomplete write."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, from_json, get, lit

from creditloom.functions.numbers import anchor_pattern

JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def parse_json_strict(body: Column | str, schema: str) -> Column:
    """Parse ``body`` with ``schema``, returning null unless it is exactly one complete value of that type.

    ``from_json`` ignores trailing text and accepts an object as a single-element array. The body is therefore parsed
    as the first field of an envelope, whose trailing sentinel field is only reached if the body terminates correctly.
    """
    envelope = concat(lit('{"document":'), body, lit(',"closed":true}'))
    parsed = from_json(envelope, f"document {schema}, closed boolean", JSON_OPTIONS)
    return get(F.filter(array(parsed), lambda record: record["closed"]), 0)["document"]


def is_empty_object(body: Column) -> Column:
    return body.rlike(anchor_pattern(r"\s*+\{\s*+\}\s*+"))


def nested_literal(value: Any, schema: str) -> Column:
    """Convert nested lists and dicts to a single literal, so the expression tree does not grow with their size."""
    return from_json(lit(json.dumps(value)), schema)
