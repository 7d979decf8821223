"""Read and write uploaded CSV files whose headers may differ.

All files are parsed positionally in one pass. Each file's header row then maps positions to columns,
which avoids opening files twice or collecting a file listing.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    lit,
    sort_array,
)

from holdfast.operators.joins import Lookup
from holdfast.schema import column_names, to_ddl
from holdfast.session import run_concurrently, materialize_and_aggregate
from holdfast.sources.csv_files import DIALECT, csv_reader, file_stem, sample_header
from holdfast.sources.folders import repartition_for_write, partition_overwrite_writer
from holdfast.sources.tables import (
    stage_as_parquet,
    file_position_columns,
    create_literal_df,
    add_file_order_index,
)

# Extra columns to parse beyond the sampled header's width. Files are reparsed only if a header needs more.
EXTRA_CSV_COLUMNS = 16


@dataclass(frozen=True)
class UploadedFiles:
    """Raw customer files combined into one table of string values.

    ``rows`` contains ``upload_id``, ``row_no``, the requested columns, the raw ``cells`` and the file's
    ``header_no``. ``set_aside`` lists uploads with inconsistent headers, which are excluded from ``rows``.
    """

    rows: DataFrame
    headers: list[list[str]]
    set_aside: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        input_dir: str,
        requested_columns: Sequence[str],
        *,
        single_line: bool = False,
    ) -> "UploadedFiles":
        """Read one upload per ``upload_id=N`` partition or, if unpartitioned, one per file, identified by file name.

        Rows are numbered in file order unless the file provides ``row_no``. Missing columns and missing
        trailing fields are null. Fields beyond the header are not mapped to any column.
        """
        num_columns = len(sample_header(spark, input_dir)) + EXTRA_CSV_COLUMNS
        is_header = (col("_split") == 0) & (col("_position") == col("_first"))
        while True:
            records_df = _read_csv_records(spark, input_dir, num_columns, single_line)
            headers_df = records_df.filter(is_header).select(
                "upload_id", "_file", "cells"
            )
            headers_df, raw_headers = materialize_and_aggregate(
                headers_df, sort_array(collect_set("cells"))
            )
            if all(cells[-1] is None for cells in raw_headers):
                break
            num_columns *= 4

        headers = list(map(_parse_header, raw_headers))
        columns = ["row_no", *requested_columns]
        mappings = [
            {
                "cells": cells,
                "header_no": header_no,
                "places": _places(header, columns, absent=num_columns),
            }
            for header_no, (cells, header) in enumerate(zip(raw_headers, headers))
        ]
        schema = {"cells": "array<string>", "header_no": "int", "places": "array<int>"}
        header_counts_df = headers_df.groupBy("upload_id").agg(
            count_distinct("cells").alias("headers")
        )
        rejected_df = header_counts_df.filter("headers > 1").select(
            "upload_id", lit("its files differ in header").alias("reason")
        )
        valid_files_df = headers_df.join(rejected_df, "upload_id", "left_anti").join(
            create_literal_df(spark, mappings, schema), "cells"
        )
        data_df = Lookup(valid_files_df.drop("upload_id", "cells"), ["_file"]).attach(
            records_df.filter(~is_header), "inner"
        )

        source_row_no, *cells = (
            expr(f"get(cells, places[{index}])").alias(name)
            for index, name in enumerate(columns)
        )
        row_no = coalesce(source_row_no.try_cast("bigint"), "record_no").alias("row_no")
        return cls(
            data_df.select("upload_id", row_no, *cells, "header_no", "cells"),
            headers,
            rejected_df,
        )

    def write_extended(
        self, df: DataFrame, added_columns: Sequence[str], path: str
    ) -> None:
        """Overwrite each upload's partition with its original columns followed by ``added_columns``.

        ``df`` is scanned once per header, so it is best stored partitioned by ``header_no``.
        """
        replaced_columns = ("upload_id", *added_columns)

        def write_header_group(header_no: int, header: list[str]) -> None:
            output_df = repartition_for_write(
                df.filter(col("header_no") == header_no), ["upload_id"], "row_no"
            )
            source_indices = [
                i
                for i, name in enumerate(column_names(header, replaced_columns))
                if name not in replaced_columns
            ]
            source_columns = [col("cells")[i].alias(header[i]) for i in source_indices]
            partition_overwrite_writer(
                output_df.select("upload_id", *source_columns, *added_columns),
                "upload_id",
            ).options(**DIALECT).csv(path)

        run_concurrently(
            df.sparkSession,
            *[
                partial(write_header_group, *header)
                for header in enumerate(self.headers)
            ],
        )


def _read_csv_records(
    spark: SparkSession, input_dir: str, num_columns: int, single_line: bool
) -> DataFrame:
    schema = {f"_c{i}": "string" for i in range(num_columns)}
    raw_df = csv_reader(spark, single_line=single_line).csv(
        input_dir, to_ddl(schema), header=False, mode="PERMISSIVE"
    )
    upload_id = (
        col("upload_id").cast("bigint")
        if "upload_id" in raw_df.columns
        else file_stem()
    )
    staged_df = stage_as_parquet(
        raw_df.select(
            upload_id.alias("upload_id"),
            array(*schema).alias("cells"),
            *file_position_columns(),
        )
    )
    return add_file_order_index(staged_df, "record_no", ["upload_id"])


def _parse_header(cells: list[str | None]) -> list[str]:
    num_columns = max(
        (i + 1 for i, cell in enumerate(cells) if cell is not None), default=0
    )
    return [(cell or "").removeprefix("\ufeff") for cell in cells[:num_columns]]


def _places(header: list[str], columns: Sequence[str], absent: int) -> list[int]:
    names = column_names(header, columns)
    return [names.index(name) if name in names else absent for name in columns]
