"""Column expressions for normalising whitespace, paths, categories and churn labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    regexp_replace,
    replace,
    translate,
    url_decode,
    when,
)

WHITE_SPACE = " \t\r\n"
MISSING_CATEGORY = "nan"


def strip(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITE_SPACE))


def unescape_path(uri: Column) -> Column:
    """Percent-decode a file path reported by Spark, preserving plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def escape_path_traversal(path: Column) -> Column:
    """Replace ``..`` segments in a relative path with ``%2E%2E`` to prevent path traversal."""
    return regexp_replace(path, r"(?<![^/])\.\.(?![^/])", "%2E%2E")


def category_text(text: Column) -> Column:
    """Return the category value, mapping null and empty strings to ``MISSING_CATEGORY``."""
    return when(text != "", text).otherwise(MISSING_CATEGORY)


def strict_label(text: Column) -> Column:
    """Encode a label from the training export: 1 for exactly 'Yes', otherwise 0."""
    return text.eqNullSafe("Yes").cast("int")


def lenient_label(text: Column) -> Column:
    """Encode a label from a manual upload: 1 for 'yes', ignoring case and surrounding whitespace, otherwise 0."""
    return translate(strip(text), "YES", "yes").eqNullSafe("yes").cast("int")
