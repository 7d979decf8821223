"""CLI commands for the corpus operators. Each reads Parquet and writes a new Parquet directory, so they can be chained."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.cli.main import build_parser, run_command
from holdfast.llm import (
    decontamination,
    fingerprints,
    html_extraction,
    jaccard_join,
    secret_scan,
    sentence_pieces,
    substring_dedup,
    token_counts,
)
from holdfast.llm.corpus import configure_arrow_batch_size
from holdfast.llm.quality import QUALITY_THRESHOLD, QualityModel
from holdfast.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from holdfast.sources.tables import ensure_min_parallelism


def extract_text(spark: SparkSession, pages: str, output: str) -> None:
    """Convert web pages (page_id, url, html) to documents (doc_id, url, text, n_chars), removing boilerplate."""
    extracted_df = html_extraction.extract_main_text(_read(spark, pages))
    extracted_df.withColumnRenamed("page_id", "doc_id").write.parquet(output)


def fit_quality(
    spark: SparkSession, docs: str, labels: str, model: str, metadata: str = ""
) -> None:
    """Train and save a quality model on labels (doc_id, quality). Metadata lists extra features, comma-separated."""
    metadata_cols = metadata.split(",") if metadata else []
    QualityModel.fit(_read(spark, docs), _read(spark, labels), metadata_cols).save(
        spark, model
    )


def drop_junk(
    spark: SparkSession,
    docs: str,
    model: str,
    output: str,
    keep_from: float = QUALITY_THRESHOLD,
) -> None:
    """Drop documents that a saved quality model scores below the threshold."""
    QualityModel.load(spark, model).keep_good(
        ensure_min_parallelism(_read(spark, docs)), keep_from
    ).write.parquet(output)


def fit_toxicity(spark: SparkSession, docs: str, labels: str, model: str) -> None:
    """Train and save a toxicity model on annotations (doc_id, spans) if present, otherwise labels (doc_id, toxic)."""
    labels_df = _read(spark, labels)
    fit = ToxicityModel.fit_spans if "spans" in labels_df.columns else ToxicityModel.fit
    fit(_read(spark, docs), labels_df).save(spark, model)


def score_toxicity(
    spark: SparkSession,
    docs: str,
    model: str,
    output: str,
    toxic_from: float = TOXICITY_THRESHOLD,
) -> None:
    """Score each document and find its toxic spans with a saved toxicity model."""
    ToxicityModel.load(spark, model).score(
        ensure_min_parallelism(_read(spark, docs)), toxic_from
    ).write.parquet(output)


def drop_near_duplicates(
    spark: SparkSession,
    docs: str,
    output: str,
    threshold: float = jaccard_join.THRESHOLD,
    shingle_words: int = jaccard_join.SHINGLE_WORDS,
) -> None:
    """Keep one document from each cluster of near duplicates."""
    jaccard_join.drop_near_duplicates(
        _read(spark, docs), threshold, shingle_words
    ).write.parquet(output)


def cut_repeats(
    spark: SparkSession,
    docs: str,
    output: str,
    min_words: int = substring_dedup.MIN_WORDS,
) -> None:
    """Remove long passages that are duplicated elsewhere in the corpus."""
    substring_dedup.remove_repeats(_read(spark, docs), min_words).write.parquet(output)


def drop_leaks(spark: SparkSession, docs: str, benchmark: str, output: str) -> None:
    """Drop documents that contain a passage from a benchmark (item_id, text)."""
    decontamination.drop_contaminated(
        _read(spark, docs), _read(spark, benchmark)
    ).write.parquet(output)


def redact_secrets(
    spark: SparkSession,
    docs: str,
    output: str,
    placeholder: str = secret_scan.PLACEHOLDER,
) -> None:
    """Replace the credentials in each document with a placeholder."""
    secret_scan.redact_secrets(_read(spark, docs), placeholder).write.parquet(output)


def measure_containment(
    spark: SparkSession,
    docs: str,
    within: str,
    output: str,
    scale: int = fingerprints.SCALE,
) -> None:
    """Estimate the fraction of each document that is contained in another corpus."""
    docs_df, reference_df = (
        fingerprints.sketch_documents(ensure_min_parallelism(_read(spark, path)), scale)
        for path in (docs, within)
    )
    fingerprints.containment_in(
        docs_df, fingerprints.merge_sketches(reference_df)
    ).write.parquet(output)


def count_tokens(
    spark: SparkSession,
    docs: str,
    output: str,
    tokenizer: str = token_counts.TOKENIZER,
    limit: int = token_counts.TOKEN_LIMIT,
) -> None:
    """Count the bytes and tokens in each document, and flag documents over the token limit."""
    token_counts.count_tokens(
        ensure_min_parallelism(_read(spark, docs)), tokenizer, limit
    ).write.parquet(output)


def encode_pieces(
    spark: SparkSession,
    docs: str,
    output: str,
    tokenizer: str = sentence_pieces.MODEL,
    samples: int = sentence_pieces.SAMPLES,
    alpha: float = sentence_pieces.ALPHA,
) -> None:
    """Sample distinct SentencePiece encodings of each document."""
    sentence_pieces.encode_samples(
        ensure_min_parallelism(_read(spark, docs)), tokenizer, samples, alpha
    ).write.parquet(output)


COMMANDS = [
    extract_text,
    fit_quality,
    drop_junk,
    fit_toxicity,
    score_toxicity,
    drop_near_duplicates,
    cut_repeats,
    drop_leaks,
    redact_secrets,
    measure_containment,
    count_tokens,
    encode_pieces,
]


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments and run the selected command."""
    return run_command(
        build_parser(COMMANDS, "holdfast.llm", "Prepare text corpora with Spark."), argv
    )


def _read(spark: SparkSession, path: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return spark.read.parquet(path)
