"""Binary search over a small sorted array embedded in the query plan as a literal."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as a single string to avoid one call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def search_sorted(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements less than `value` in an ascending array of length `size`."""
    strides = array_literal(
        [1 << bit for bit in reversed(range(size.bit_length()))], "int"
    )

    def search(target: Column) -> Column:
        def advance(position: Column, stride: Column) -> Column:
            is_below = F.get(sorted_array, position + stride - 1) < target
            return F.when(is_below, position + stride).otherwise(position)

        return F.aggregate(strides, F.lit(0), advance)

    # Bind the value to a lambda variable so it is not re-evaluated at every step.
    return F.transform(F.array(value), search)[0]
