"""Arithmetic on array columns."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal via JSON, since ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def zeros(length: Column | int) -> Column:
    return F.array_repeat(F.lit(0.0), length)
