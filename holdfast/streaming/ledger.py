"""Date-partitioned streaming sink that stores each row exactly once, even if it arrives late or is redelivered."""

import operator
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, struct, when

from holdfast.operators.joins import Lookup
from holdfast.session import materialize, materialize_and_aggregate
from holdfast.sources import files
from holdfast.sources.folders import (
    DatePartitionedTable,
    repartition_for_write,
    partition_overwrite_writer,
)

# Maximum number of ranges per day used to look up a batch's IDs.
MAX_ID_RANGES = 64

_IdRangesByDay = Mapping[date, list[tuple[int, int]]]


class DeduplicationStore(DatePartitionedTable):
    """Stores each batch, sorted by ID, under ``batch=<batch id>_<min id>_<max id>`` in each of its date partitions.

    Duplicate checks scan only subdirectories whose ID ranges overlap the batch's, and only the matching
    Parquet pages within them. If IDs increase over time, a batch therefore reads only the data near its
    redelivered rows, regardless of table size. The first column of ``key`` is the ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        day_column: str = "log_date",
    ):
        super().__init__(spark, path, day_column)
        self._key, self._id = list(key), col(key[0])

    def append_new(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the rows that no earlier batch wrote to the same date partition.

        ``df`` must already be deduplicated. A replayed batch returns the same rows and overwrites its own subdirectories.
        """
        df, (min_id, max_id) = materialize_and_aggregate(
            df, struct(F.min(self._id), F.max(self._id))
        )
        if min_id is None:
            return df
        ranges_by_day = self._ranges(df, width=(max_id - min_id) // MAX_ID_RANGES + 1)
        if batch_dirs := self._overlapping_folders(ranges_by_day, batch_id):
            in_id_ranges = reduce(
                operator.or_,
                [
                    self._id.between(*id_range)
                    for id_range in _merge_id_ranges(ranges_by_day)
                ],
            )
            existing_df = (
                self.spark.read.schema(df.select(self._key).schema)
                .parquet(*batch_dirs)
                .filter(in_id_ranges)
            )
            duplicates_df = Lookup(df.select(self._key), self._key).attach(
                existing_df, "inner"
            )
            df = materialize(df.join(duplicates_df, self._key, "left_anti"))
            ranges_by_day = self._ranges(df, width=max_id - min_id + 1)
        if ranges_by_day:
            day_col = col(self.day_column)
            batch_names = [
                when(day_col == day, f"{batch_id}_{ranges[0][0]}_{ranges[-1][1]}")
                for day, ranges in ranges_by_day.items()
            ]
            output_df = repartition_for_write(
                df.withColumn("batch", coalesce(*batch_names)),
                [self.day_column, "batch"],
                self._key[0],
            )
            partition_overwrite_writer(output_df, self.day_column, "batch").parquet(
                self.path
            )
        return df

    def _ranges(self, df: DataFrame, width: int) -> _IdRangesByDay:
        """Return each day's (min, max) ID ranges in ascending order, one per bucket of size ``width``."""
        buckets_df = df.groupBy(self.day_column, floor(self._id / float(width))).agg(
            F.min(self._id), F.max(self._id)
        )
        ranges_by_day = {}
        for day, _, min_id, max_id in sorted(buckets_df.collect()):
            ranges_by_day.setdefault(day, []).append((min_id, max_id))
        return ranges_by_day

    def _overlapping_folders(
        self, ranges_by_day: _IdRangesByDay, batch_id: int
    ) -> list[str]:
        batch_dirs = []
        for day, ranges in ranges_by_day.items():
            for name in files.children(self.spark, self.folder(day)):
                dir_batch_id, dir_min_id, dir_max_id = map(
                    int, name.removeprefix("batch=").split("_")
                )
                if dir_batch_id != batch_id and any(
                    min_id <= dir_max_id and dir_min_id <= max_id
                    for min_id, max_id in ranges
                ):
                    batch_dirs.append(f"{self.folder(day)}/{name}")
        return batch_dirs


def _merge_id_ranges(ranges_by_day: _IdRangesByDay) -> list[tuple[int, int]]:
    """Merge the ID ranges of all days into at most ``MAX_ID_RANGES`` ranges, splitting at the widest gaps."""
    starts, ends = map(
        sorted,
        zip(*[id_range for ranges in ranges_by_day.values() for id_range in ranges]),
    )
    gaps = [(end, start) for end, start in zip(ends, starts[1:]) if start > end + 1]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_ID_RANGES - 1]
    )
    return list(
        zip(
            [starts[0], *[start for _, start in widest_gaps]],
            [*[end for end, _ in widest_gaps], ends[-1]],
        )
    )
