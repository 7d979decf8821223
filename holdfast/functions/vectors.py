"""Feature vectors, held as ``array<double>``: built from columns or parsed from text."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, forall, lit, split, transform, when

from holdfast.functions.documents import json_numbers, parse_json
from holdfast.functions.numbers import is_finite, parse_number
from holdfast.functions.text import strip
from holdfast.schema import FEATURES, quoted


def align_features(
    model_features: Sequence[str], available_cols: Collection[str] = FEATURES
) -> Column:
    """Assemble a feature vector in the model's feature order, filling missing columns with 0."""
    feature_exprs = [
        f"double({quoted(name)})" if name in available_cols else "0D"
        for name in model_features
    ]
    return expr(f"cast(array({', '.join(feature_exprs)}) as array<double>)")


def all_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and contains only finite numbers. The result is never null."""
    return coalesce(forall(vector, is_finite), lit(False))


def parse_leading_fields(line: Column, num_fields: int) -> Column:
    """Parse the first ``num_fields`` fields of a comma-separated line as numbers. Invalid fields become null."""
    return transform(
        F.slice(split(line, ",", num_fields + 1), 1, num_fields), parse_number
    )


def typed_numbers(text: Column) -> Column:
    """Parse numbers from a manually entered JSON array or comma-separated list, skipping blank list fields.

    The input is valid only if the result passes ``all_finite``.
    """
    trimmed = strip(text)
    tokens = F.filter(split(trimmed, ","), lambda token: strip(token) != "")
    json_vector = json_numbers(parse_json(trimmed))
    return when(trimmed.startswith("["), json_vector).when(
        trimmed != "", transform(tokens, parse_number)
    )
