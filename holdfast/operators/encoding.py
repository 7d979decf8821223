"""Label encoding: a category's code is its rank among the column's sorted distinct string values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    from_json,
    isnull,
    lit,
    octet_length,
    posexplode,
    to_json,
    when,
)

from holdfast.functions.text import category_text
from holdfast.operators.features import feature_name
from holdfast.operators.joins import Lookup
from holdfast.operators.ordered import with_rank
from holdfast.schema import CATEGORICAL_FEATURES, quoted
from holdfast.session import materialize_and_aggregate

UNSEEN_CODE = -1

# Vocabulary entries within these limits are inlined as an array. Overflow entries fall back to a join.
MAX_INLINE_CATEGORIES = 128
MAX_INLINE_CATEGORY_BYTES = 8_192


def fit_dictionary(
    rows: DataFrame,
    columns: Sequence[str] = CATEGORICAL_FEATURES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute the code and row count of each category, per column and ``scope``, in a single scan."""
    unpivoted = rows.select(
        *scope, posexplode(array(*columns)).alias("feature_no", "text")
    )
    counts = unpivoted.groupBy(
        *scope, "feature_no", category_text(col("text")).alias("category_text")
    ).count()
    return with_rank(counts, [*scope, "feature_no"], ["category_text"], "rank").select(
        *scope,
        feature_name(columns),
        "category_text",
        col("rank").cast("int").alias("category_code"),
        col("count").alias("row_count"),
    )


class CategoryEncoder:
    """Label-encodes categorical columns with a fitted dictionary, mapping unseen categories to ``UNSEEN_CODE``.

    All vocabularies are applied at once: as literals in the query plan or, for a dictionary with a
    ``scope``, through a single join that also adds the columns of ``per_scope``. A column needs an
    extra join only if its vocabulary exceeds the inline limits, and only against the overflow entries.
    """

    def __init__(
        self,
        dictionary: DataFrame,
        columns: Sequence[str] = CATEGORICAL_FEATURES,
        scope: Sequence[str] = (),
        per_scope: DataFrame | None = None,
    ):
        is_overflow = (col("category_code") >= MAX_INLINE_CATEGORIES) | (
            octet_length("category_text") > MAX_INLINE_CATEGORY_BYTES
        )
        dictionary, overflow_columns = materialize_and_aggregate(
            dictionary, collect_set(when(is_overflow, col("feature_name")))
        )
        self._columns = list(columns)
        self._scope = list(scope)
        self._overflow = {
            name: _build_column_lookup(dictionary.filter(is_overflow), name, scope)
            for name in sorted(overflow_columns)
        }

        # Replace oversized strings with null so that array indexes still match category codes.
        inline = dictionary.filter(col("category_code") < MAX_INLINE_CATEGORIES)
        inline = inline.withColumn(
            "category_text", when(~is_overflow, col("category_text"))
        )
        vocabularies = inline.groupBy(*scope).agg(
            _collect_vocabularies(columns).alias("_vocabularies")
        )
        if scope:
            vocabularies = (
                vocabularies
                if per_scope is None
                else vocabularies.join(per_scope, list(scope), "left")
            )
            self._with_vocabularies = Lookup(vocabularies, scope).attach
        else:
            vocabularies_json = vocabularies.select(to_json("_vocabularies")).first()[0]
            vocabularies_literal = from_json(
                lit(vocabularies_json), "array<array<string>>"
            )
            self._with_vocabularies = lambda rows: rows.withColumn(
                "_vocabularies", vocabularies_literal
            )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace the categorical values in ``rows`` with their codes."""
        texts = {name: category_text(col(name)) for name in self._columns}
        codes = {
            name: (array_position(col("_vocabularies")[index], text) - 1).cast("int")
            for index, (name, text) in enumerate(texts.items())
        }
        overflow_texts = {f"_text_{name}": texts[name] for name in self._overflow}
        encoded = (
            self._with_vocabularies(rows)
            .withColumns(overflow_texts)
            .withColumns(codes)
            .drop("_vocabularies")
        )
        for name, lookup in self._overflow.items():
            join_keys = rows.select(*self._scope, texts[name].alias("_text"))
            joined = lookup.attach(
                encoded.withColumnRenamed(f"_text_{name}", "_text"), keys=join_keys
            )
            encoded = joined.withColumn(name, coalesce("_code", name)).drop(
                "_text", "_code"
            )
        added_columns = [name for name in encoded.columns if name not in rows.columns]
        return encoded.selectExpr(*map(quoted, [*rows.columns, *added_columns]))


def compute_encoding_skew(
    upload_dictionary: DataFrame, training_dictionary: DataFrame
) -> DataFrame:
    """Count the rows whose category was unseen or encoded differently in training, per upload and feature."""
    join_keys = ["feature_name", "category_text"]
    training_lookup = Lookup(
        training_dictionary.select(
            *join_keys, col("category_code").alias("training_code")
        ),
        join_keys,
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("row_count")).otherwise(0))

    return (
        training_lookup.attach(upload_dictionary)
        .groupBy("upload_id", "feature_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").cast("int").alias("distinct_texts"),
            count_rows_where(isnull("training_code")).alias("unseen_rows"),
            count_rows_where(col("training_code") != col("category_code")).alias(
                "miscoded_rows"
            ),
        )
    )


def _collect_vocabularies(columns: Sequence[str]) -> Column:
    """Aggregate dictionary rows into one array of categories per column, indexed by category code."""
    entries_template = "collect_list(struct(category_code, category_text)) filter (where feature_name = '{}')"
    arrays = [
        f"sort_array({entries_template.format(name)}).category_text" for name in columns
    ]
    return expr(f"cast(array({', '.join(arrays)}) as array<array<string>>)")


def _build_column_lookup(
    dictionary: DataFrame, name: str, scope: Sequence[str]
) -> Lookup:
    entries = dictionary.filter(col("feature_name") == name)
    return Lookup(
        entries.selectExpr(*scope, "category_text as _text", "category_code as _code"),
        [*scope, "_text"],
    )
