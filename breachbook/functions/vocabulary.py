"""Array literals and label encoding based on a small vocabulary."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as one value rather than per element like `lit`."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def encode_label(column: str, vocabulary: Sequence[str]) -> Column:
    """Encode a label as its 1-based index in `vocabulary`; null and unknown labels map to 0."""
    position = F.array_position(constant_array(vocabulary, "string"), F.col(column))
    return F.coalesce(position, F.lit(0))


def decode_label(code: Column, vocabulary: Sequence[str]) -> Column:
    """Decode a code from `encode_label` back to its label; 0 maps to null."""
    return F.get(constant_array(vocabulary, "string"), code.cast("int") - 1)
