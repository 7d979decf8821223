"""FracMinHash document sketches, implemented with native Spark expressions.

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range. Unlike a fixed-size MinHash, it grows
with the text, and all sketches sample the same shingles. It can therefore estimate containment between texts of very
different sizes, and the sketch of a union is the union of the sketches. See Broder, "On the Resemblance and Containment
of Documents" (1997), and Irber et al., "Lightweight Compositional Analysis of Metagenomes with FracMinHash" (2022).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from holdfast.llm.expressions import let
from holdfast.operators.joins import Lookup

SHINGLE_WORDS = 5
SCALE = 8

_MAX_HASH = 2**63 - 1


def sketch(
    text: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sorted, distinct shingle hashes sampled from a text.

    The text is lower-cased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms one
    shingle, and a null or blank text has none.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(*[get(words, start + i) for i in range(shingle_words)]), 1
            )

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        return when(size(words) > 0, transform(starts, hash_shingle)).otherwise(array())

    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)
    return sort_array(array_distinct(rescale(let(words, hash_shingles), scale)))


def rescale(hashes: Column, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale``."""
    if scale < 1:
        raise ValueError("the scale must be 1 or more")
    return F.filter(hashes, lambda value: value <= _MAX_HASH // scale)


def union_sketches(left: Column, right: Column) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(left, right))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles that are in ``reference``. Return null if ``query`` is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity. Return null if both sketches are empty."""
    return try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )


def fingerprint(
    text: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Encode a text's sketch as space-separated hex, prefixed with a digest that distinguishes very short texts."""
    digest = array(xxhash64(coalesce(text, lit(""))))
    return array_join(
        transform(concat(digest, sketch(text, scale, shingle_words)), F.hex), " "
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two fingerprints. Texts with empty sketches score 1 if equal, otherwise 0."""
    sketches = [regexp_extract_all(value, lit(r" (\w+)")) for value in (left, right)]
    estimate = let(array(*sketches), lambda pair: jaccard_similarity(pair[0], pair[1]))
    return when(left == right, 1.0).otherwise(coalesce(estimate, lit(0.0)))


def sketch_documents(
    docs: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``sketch`` column computed from ``text``, replacing any existing column of that name.

    Null text is treated as empty. Rows are sketched independently, regardless of id, and empty input gives empty output.
    """
    return docs.withColumn(
        "sketch", sketch(col("text").cast("string"), scale, shingle_words)
    )


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], scale: int = SCALE
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and its similarity to each text column in ``other_cols``.

    Each column ``x`` produces ``x_fingerprint`` and ``near_x``. Edge cases are handled as in ``sketch_documents``.
    """
    source_cols = {"fingerprint": "text"} | {
        f"{name}_fingerprint": name for name in other_cols
    }
    fingerprinted_df = df.withColumns(
        {target: fingerprint(col(name), scale) for target, name in source_cols.items()}
    )
    return fingerprinted_df.withColumns(
        {
            f"near_{name}": fingerprint_similarity(
                col("fingerprint"), col(f"{name}_fingerprint")
            )
            for name in other_cols
        }
    )


def merge_sketches(sketches_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge sketches per group, or across all rows. The result has one row per ``hash``, so groups can be any size."""
    return sketches_df.select(*group_cols, explode("sketch").alias("hash")).distinct()


def containment_in(sketches_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Estimate the ``containment`` of each ``doc_id`` in a merged sketch, such as that of another corpus.

    Rows that share an id are merged, and a document with an empty sketch gets null.
    """
    hashes_df = sketches_df.select(
        "doc_id", explode_outer("sketch").alias("hash")
    ).distinct()
    joined_df = Lookup(
        reference_df.select("hash", lit(True).alias("held")).distinct(), ["hash"]
    ).attach(hashes_df)
    return joined_df.groupBy("doc_id").agg(
        try_divide(count("held"), count("hash")).alias("containment")
    )
