"""Read and write directory trees of plain text files on the executors."""

from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace

from holdfast.functions.text import escape_path_traversal, unescape_path
from holdfast.sources import files

# Each file requires a round trip to storage, so tasks are sized by file count.
FILES_PER_TASK = 200


def write_text_files(df: DataFrame, root: str) -> int:
    """Write each ``file_text`` to ``root/target_path`` and return the number of files written.

    Files with unchanged content are skipped, so task retries and job reruns are idempotent.
    Paths come from the data, so ``escape_path_traversal`` is applied to prevent writes outside ``root``.
    Executors access storage through Arrow, which reads credentials from the executor environment.
    """
    # Hadoop and Arrow use different URI schemes for S3.
    root_uri = files.qualify_path(df.sparkSession, root).replace("s3a://", "s3://", 1)

    def write_changed_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, base_path = pyarrow.fs.FileSystem.from_uri(root_uri)
        num_written = 0
        for batch in batches:
            paths = [f"{base_path}/{path}" for path in batch["path"].to_pylist()]
            for path, file_info, content in zip(
                paths, fs.get_file_info(paths), batch["content"].to_pylist()
            ):
                if file_info.size == len(content):
                    with fs.open_input_file(path) as stream:
                        if stream.read() == content:
                            continue
                fs.create_dir(path.rpartition("/")[0])
                with fs.open_output_stream(path, compression=None) as stream:
                    stream.write(content)
                num_written += 1
        yield pa.record_batch({"written": [num_written]})

    path = escape_path_traversal(col("target_path"))
    content = col("file_text").cast("binary")
    contents_df = repartition_by_file_count(df).select(
        path.alias("path"), content.alias("content")
    )
    return (
        contents_df.mapInArrow(write_changed_files, "written bigint")
        .agg(F.sum("written"))
        .first()[0]
        or 0
    )


def repartition_by_file_count(df: DataFrame) -> DataFrame:
    """Repartition ``df`` (one row per file) to use all cores and limit each task to roughly ``FILES_PER_TASK`` files."""
    num_files = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(1, min(num_files, parallelism), num_files // FILES_PER_TASK), "target_path"
    )


def read_text_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read non-empty files under ``root`` as ``store_path`` (relative to ``root``) and ``file_text``."""
    text_df = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
    depth = len(
        [
            segment
            for segment in urlsplit(files.qualify_path(spark, root)).path.split("/")
            if segment
        ]
    )
    relative_path = regexp_replace(
        "_metadata.file_path", f"^[^:]+:(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    )
    return text_df.select(
        unescape_path(relative_path).alias("store_path"),
        col("value").alias("file_text"),
    )
