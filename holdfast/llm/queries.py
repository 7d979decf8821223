"""Predefined queries over a directory of corpus tables, each using its production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from holdfast.llm import (
    decontamination,
    html_extraction,
    jaccard_join,
    secret_scan,
    sentence_pieces,
    substring_dedup,
    token_counts,
)
from holdfast.llm.corpus import read_corpus, read_repartitioned
from holdfast.llm.learning import is_held_out
from holdfast.llm.quality import QualityModel
from holdfast.llm.toxicity import ToxicityModel


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of direct matches."""
    return jaccard_join.jaccard_groups(read_corpus(spark, sf_dir))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return html_extraction.extract_main_text(read_corpus(spark, sf_dir, "pages"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    return decontamination.flag_contaminated(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "benchmark")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    scored_df = quality_model(spark, sf_dir).score(read_repartitioned(spark, sf_dir))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words in repeated passages and a digest of the remaining text."""
    deduplicated_df = substring_dedup.remove_repeats(read_corpus(spark, sf_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret counts by pattern, a digest of their spans, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(read_corpus(spark, sf_dir), with_names=True).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ],
        sha2(format_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    return token_counts.count_tokens(read_repartitioned(spark, sf_dir))


def sampled_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document, with their scores and a round-trip check."""
    return sentence_pieces.encode_samples(read_repartitioned(spark, sf_dir))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans from a model trained without the held-out labels."""
    model = ToxicityModel.fit(
        read_corpus(spark, sf_dir), _training_labels(spark, sf_dir)
    )
    scored_df = model.score(read_repartitioned(spark, sf_dir))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "spans"
    )


def quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Fit the corpus's quality model. Language and source are excluded to avoid scoring text by its origin."""
    return QualityModel.fit(
        read_corpus(spark, sf_dir),
        _training_labels(spark, sf_dir),
        metadata=["n_chars"],
    )


def _training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus(spark, sf_dir, "labels").filter(~is_held_out())
