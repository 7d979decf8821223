"""Convert raw documents to training tokens: filter by quality, deduplicate, decontaminate, redact secrets, tokenize.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory. All stages except
the last preserve their input columns, including extra ones, and all stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from holdfast.llm import (
    decontamination,
    jaccard_join,
    queries,
    secret_scan,
    sentence_pieces,
)
from holdfast.llm.corpus import read_corpus, configure_arrow_batch_size
from holdfast.session import build_session
from holdfast.sources.tables import stage_as_parquet, ensure_min_parallelism


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with the corpus quality model. Rows are scored independently; null text is treated as empty."""
    configure_arrow_batch_size(spark)
    return queries.quality_model(spark, sf_dir).keep_good(ensure_min_parallelism(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping each group's smallest ID and all blank texts. Output IDs are unique, non-null."""
    configure_arrow_batch_size(spark)
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark passage. Rows are checked independently; rows with null text are kept."""
    configure_arrow_batch_size(spark)
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in ``text`` and recompute ``n_chars``, keeping all rows. Both stay null for null text."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct encodings per row, each verified by decoding. Null or empty text yields one empty encoding."""
    configure_arrow_batch_size(spark)
    return sentence_pieces.encode_samples(ensure_min_parallelism(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, staging intermediate results as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, stage_as_parquet(docs) if stage_index else docs, sf_dir)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the result to a new directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
