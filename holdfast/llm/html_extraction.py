"""Extract the main text of web pages by removing site boilerplate.

Elements that the markup identifies as boilerplate are dropped first. The remaining boilerplate is detected by
repetition: the token streams of a host's pages are concatenated, and a suffix array finds long substrings that occur
on multiple pages. Boilerplate covered by these repeats is removed, and unique spans are kept.

A host too large for one task is split into shards. Each shard emits all its token windows (n-grams), even those seen
on a single page, and receives host-level totals for the ones that repeat. Every page is therefore filtered using exact
counts for its whole host, and the result does not depend on the sharding. Pages marked up as articles only have
site-wide text removed, so a host with only article pages and no site-wide text skips the count shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    xxhash64,
)

from holdfast.llm.arrays import (
    split_batches_by_bytes,
    byte_lengths,
    binary_search,
    mix64,
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from holdfast.llm.boilerplate import SITE_WIDE_SHARE, main_content_mask
from holdfast.llm.markup import Page, PageReader
from holdfast.llm.packs import RecordLayout, shuffle_partitions
from holdfast.llm.suffix_array import count_ngram_owners
from holdfast.llm.words import Words
from holdfast.operators.joins import Lookup

MIN_TOKENS = 6

# Target markup size per shard, subject to a minimum number of pages per shard.
SHARD_BYTES = 2**20
SHARD_PAGES = 200
# A host's window counts are aggregated in buckets, each roughly the size of this many shards.
BUCKET_SHARDS = 4

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
_HOST_COLUMNS = ["host", "host_pages", "shards"]
_PAGE_TYPES = [pa.string(), pa.list_(pa.int32()), pa.list_(pa.string()), pa.bool_()]
_PARSED_SCHEMA = (
    "host string, host_pages long, shards long, page_id long, url string, "
    "text string, sizes array<int>, slots array<string>, is_article boolean"
)
_COUNTS_LAYOUT = RecordLayout(windows=np.uint64, pages=np.uint32)
_SHARD_COUNTS_SCHEMA = f"{_COUNTS_LAYOUT.schema}, host string, shard long"
_TOTALS_SCHEMA = f"{_COUNTS_LAYOUT.schema}, host string"
_RESULT_SCHEMA = "page_id long, url string, text string"


def extract_main_text(pages: DataFrame, min_tokens: int = MIN_TOKENS) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``n_chars`` for each row of ``page_id``, ``url`` and ``html``.

    Character references are decoded, and the words of retained blocks are joined with single spaces. A repeat must
    span at least ``min_tokens`` words, or an entire shorter block.

    Null or empty HTML yields empty text, and malformed HTML is parsed on a best-effort basis. Duplicate rows are
    treated as copies of a page, and each produces an output row. Pages without a host are processed independently.
    IDs pass through, including nulls. Other columns are ignored, and empty input yields an empty result.
    """
    pages = pages.selectExpr(
        "bigint(page_id) as page_id", "string(url) as url", "string(html) as text"
    )
    pages = pages.withColumn(
        "host", coalesce(regexp_extract(lower("url"), _HOST, 1), lit(""))
    )
    host_bytes = F.sum(octet_length(concat_ws("", "page_id", "url", "text")) + 1)
    num_shards = least(
        ceil(host_bytes / SHARD_BYTES), floor(F.count("*") / SHARD_PAGES)
    )
    host_stats = pages.groupBy("host").agg(
        F.count("*").alias("host_pages"), num_shards.alias("shards")
    )
    with_stats = Lookup(host_stats.filter(col("shards") > 1), ["host"]).attach(pages)

    small_hosts = _parse_and_shard_pages(with_stats.filter(isnull("shards"))).groupBy(
        "host", "shard"
    )
    extracted = small_hosts.applyInArrow(
        lambda rows: _TokenStream(rows, min_tokens).extract_alone(), _RESULT_SCHEMA
    )
    extracted = extracted.union(
        _extract_in_shards(
            _parse_and_shard_pages(with_stats.filter(isnotnull("shards"))), min_tokens
        )
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _parse_and_shard_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into blocks and repartition by host and shard. Parsing first avoids shuffling the raw HTML."""
    parsed = pages.select(*_HOST_COLUMNS, "page_id", "url", "text").mapInArrow(
        _parse_batches, _PARSED_SCHEMA
    )
    sharded = parsed.withColumn(
        "shard", pmod(xxhash64("page_id", "url", "text"), col("shards"))
    )
    return sharded.repartition(shuffle_partitions(pages.sparkSession), "host", "shard")


def _extract_in_shards(parsed: DataFrame, min_tokens: int) -> DataFrame:
    shards = parsed.groupBy("host", "shard")
    hosts = shards.applyInArrow(
        lambda rows: _TokenStream(rows, min_tokens).host_to_count(),
        "host string, shards long",
    )
    requests = hosts.distinct().select(
        "host", explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    )
    shard_counts = shards.cogroup(requests.groupBy("host", "shard")).applyInArrow(
        lambda rows, request: _count_shard_windows(
            rows if len(request) else rows[:0], min_tokens
        ),
        _SHARD_COUNTS_SCHEMA,
    )
    totals = (
        shard_counts.groupBy("host", "bucket")
        .applyInArrow(_aggregate_window_counts, _TOTALS_SCHEMA)
        .withColumnRenamed("bucket", "shard")
    )
    return shards.cogroup(totals.groupBy("host", "shard")).applyInArrow(
        lambda rows, host_counts: _TokenStream(rows, min_tokens).extract_by(
            host_counts
        ),
        _RESULT_SCHEMA,
    )


def _count_shard_windows(rows: pa.Table, min_tokens: int) -> pa.Table:
    """Return the page count of each window in a shard, packed by aggregation bucket."""
    windows, page_counts = (
        _TokenStream(rows, min_tokens).count()
        if len(rows)
        else np.zeros((2, 0), np.uint64)
    )
    num_buckets = sum(rows["shards"][:1].to_pylist()) // BUCKET_SHARDS + 1
    return _with_group_key(
        _COUNTS_LAYOUT.pack(windows, num_buckets, windows, page_counts),
        rows.select(["host", "shard"]),
    )


def _aggregate_window_counts(sightings: pa.Table) -> pa.Table:
    """Sum a bucket's page counts and return the windows found on at least two pages, packed by source shard."""
    windows, page_counts = _COUNTS_LAYOUT.unpack(sightings)
    shards = (
        sightings["shard"]
        .to_numpy()
        .repeat(byte_lengths(sightings["windows"]) // windows.itemsize)
    )
    _, inverse = np.unique(windows, return_inverse=True)
    totals = np.bincount(inverse, page_counts)[inverse]
    is_repeat = totals > 1
    packed = _COUNTS_LAYOUT.pack(
        shards[is_repeat].view(np.uint64),
        shards.max() + 1,
        windows[is_repeat],
        totals[is_repeat],
    )
    return _with_group_key(packed, sightings.select(["host"]))


def _with_group_key(packed: pa.RecordBatch, group: pa.Table) -> pa.Table:
    """Append the group's key columns to every packed row."""
    keys = group.take(np.zeros(len(packed), np.int64))
    return pa.table(
        packed.columns + keys.columns, packed.column_names + keys.column_names
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        columns = zip(*map(PageReader().read, batch["text"].fill_null("").to_pylist()))
        parsed = dict(zip(Page._fields, map(pa.array, columns, _PAGE_TYPES)))
        yield pa.record_batch(dict(zip(batch.column_names, batch.columns)) | parsed)


class _TokenStream:
    """The concatenated tokens of a group of pages from one host."""

    def __init__(self, rows: pa.Table, min_tokens: int):
        self._rows, self._length = rows, min_tokens
        self._words = Words.between_spaces(rows["text"].combine_chunks())
        blocks = rows["sizes"].combine_chunks()
        # Pad short blocks to the window length, and end every block with a unique sentinel token.
        block_sizes = blocks.flatten().to_numpy()
        offsets = counts_to_offsets(np.maximum(block_sizes, min_tokens) + 1)
        self._word_places = concat_ranges(offsets[:-1], block_sizes)
        self._starts = concat_ranges(offsets[:-1], np.diff(offsets) - min_tokens)
        self._pages = blocks.value_parent_indices().to_numpy()[
            offsets_to_row_indices(offsets)
        ]
        self._tokens = np.zeros(offsets[-1], np.uint64)
        self._tokens[self._word_places] = self._words.hashes
        self._tokens[offsets[1:] - 1] = np.arange(1, len(offsets))

    def extract_alone(self) -> pa.Table:
        """Extract the main text of each page of an unsharded host."""
        return self._extract(self._on_pages(), len(self._rows))

    def host_to_count(self) -> pa.Table:
        """Return the host if this shard shows that host-level counts may be needed, otherwise an empty table.

        Site-wide text always reaches ``SITE_WIDE_SHARE`` in at least one shard.
        """
        all_articles = all(self._rows["is_article"].to_pylist())
        needs_counts = not all_articles or self._on_pages().max(
            initial=0
        ) >= SITE_WIDE_SHARE * len(self._rows)
        host = self._rows.select(["host", "shards"])[:1]
        return host if needs_counts and host["host"][0].as_py() else host[:0]

    def count(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard's distinct window hashes and the number of its pages that contain each."""
        windows, first_indices = np.unique(
            self._hashes(self._starts), return_index=True
        )
        return windows, self._on_pages()[first_indices]

    def extract_by(self, host_counts: pa.Table) -> pa.Table:
        """Extract the main text of each page in the shard using host-level window counts."""
        repeats, totals = _COUNTS_LAYOUT.unpack(host_counts)
        order = np.argsort(repeats)
        repeats, totals = repeats[order], totals[order]
        found, indices = binary_search(repeats, self._hashes(self._starts))
        page_counts = np.ones(len(self._starts), np.int64)
        page_counts[found] = totals[indices[found]]
        return self._extract(page_counts, sum(self._rows["host_pages"][:1].to_pylist()))

    def _on_pages(self) -> np.ndarray:
        if not self._rows["host"][0].as_py():
            return np.ones(len(self._starts), np.int64)
        return count_ngram_owners(self._tokens, self._pages, self._length)[self._starts]

    def _hashes(self, starts: np.ndarray) -> np.ndarray:
        factors = mix64(np.arange(self._length)) | 1
        return sum(
            self._tokens[starts + offset] * factor
            for offset, factor in enumerate(factors)
        )

    def _report(self, repeats: np.ndarray, pages: np.ndarray) -> pa.Table:
        host = self._rows.select(_HOST_COLUMNS)[:1]
        counts = struct_lists(
            np.zeros(len(repeats), np.int64), 1, repeat=repeats, pages=pages
        )
        return host.append_column("repeats", counts[: len(host)])

    def _extract(self, page_counts: np.ndarray, host_pages: int) -> pa.Table:
        """Remove boilerplate, scoring each word by the highest page count of any window that covers it."""
        is_repeat = page_counts > 1
        max_counts = np.ones(len(self._tokens), np.int64)
        for offset in range(self._length):
            np.maximum.at(
                max_counts, self._starts[is_repeat] + offset, page_counts[is_repeat]
            )
        counts_by_page = np.split(
            max_counts[self._word_places], self._words.offsets[1:-1]
        )
        pages = map(
            Page._make, zip(*[self._rows[name].to_pylist() for name in Page._fields])
        )
        content_masks = [
            main_content_mask(page, counts, host_pages)
            for page, counts in zip(pages, counts_by_page)
        ]
        texts = self._words.joined(np.concatenate([np.zeros(0, bool), *content_masks]))
        return self._rows.select(["page_id", "url"]).append_column("text", texts)
