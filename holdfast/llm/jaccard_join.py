"""Group near-duplicate documents using an exact Jaccard self-join on word shingles.

1. Build an inverted index from shingles to documents. Single-document posting lists are dropped, and identical
   lists are merged into one weighted list.
2. A document's *profile* is its shingle count and its posting lists, rarest first. Documents with identical profiles
   (duplicates, or instances of one template) form an equivalence class and are searched only once.
3. Apply prefix filtering: two documents can only link if their rarest common list is in both prefixes. Every list
   has a blocking key (``host``), the min-hash of its documents, and a class is replicated to the blocks of its prefix.
   Similar lists share a blocking key, so each profile is shuffled to very few blocks.
4. Compare each large cluster of near duplicates with its most central member. Members so close to it that any two
   must link form a *clique*, whose links are counted without pairwise comparisons.
5. Split each block into bounded tiles, in which DivideSkip finds the classes that reach the required overlap.
   A tile returns link counts and a spanning forest, never pairs.

Shingles are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from holdfast.llm.arrays import (
    split_batches_by_bytes,
    to_binary_array,
    to_list_array,
    binary_search,
    mix64,
    counts_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    runs,
)
from holdfast.llm.components import connected_components
from holdfast.llm.corpus import id_and_text, deduplicate_by_id, sum_column
from holdfast.llm.divide_skip import InvertedIndex
from holdfast.llm.packs import RecordLayout, shuffle_partitions
from holdfast.llm.words import Words
from holdfast.operators.joins import Lookup
from holdfast.sources.tables import stage_as_parquet

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# Approximate limits on the number of classes and bytes of list IDs on one side of a tile.
TILE_CLASSES = 128
TILE_BYTES = 4 * 2**20
# Minimum number of documents in a cluster for clique detection.
CROWD = 32
# Very frequent shingles are detected by sampling. This only affects load balancing, never the result.
SAMPLED_SHARE = 0.01
FREQUENT_IN_SAMPLE = 16
FREQUENT_SHINGLES = 200_000

_POSTINGS_LAYOUT = RecordLayout(shingle=np.uint64, doc_id=np.int64)
_MEMBERSHIPS_LAYOUT = RecordLayout(
    doc_id=np.int64, list_id=np.uint64, host=np.int64, weight=np.int32
)
_PROFILE_SCHEMA = (
    "doc_id long, signature binary, size long, shared long, centrality double, "
    "list_ids binary, weights binary, hosts array<long>"
)


class _FrequentShingles(NamedTuple):
    """Sorted shingles whose posting lists are too long for one task, with each list's ID and blocking key."""

    shingles: np.ndarray
    list_ids: np.ndarray
    hosts: np.ndarray


def jaccard_groups(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. Each document is represented by its set
    of shingles; a document shorter than one shingle uses its whole word sequence. Two documents link if their Jaccard
    similarity is at least ``threshold``, and ``component_id`` is the smallest ID in the connected component.

    Null or blank text has no shingles and no links. Rows with a null ID are dropped, and rows are deduplicated by ID,
    keeping the greatest text. Other columns are ignored, and empty input yields an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    texts = deduplicate_by_id(docs.select(*id_and_text()))
    stats_schema = "doc_id long, n_shingles long, lot long, sampled array<long>"
    sizes = stage_as_parquet(
        texts.mapInArrow(partial(_compute_shingle_stats, shingle_words), stats_schema)
    )
    profiles = stage_as_parquet(
        _build_profiles(texts, sizes, min_jaccard, shingle_words)
    )
    components = Lookup(_find_class_components(profiles, min_jaccard), ["signature"])
    linked = components.attach(profiles.select("doc_id", "signature"), "inner")
    return sizes.join(linked, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the document with the smallest ID in each group, preserving all its columns.

    Nulls and duplicate IDs are handled as in ``jaccard_groups``.
    """
    groups = jaccard_groups(docs, threshold, shingle_words)
    duplicates = groups.filter(col("component_id") != col("doc_id")).select(
        "doc_id", "component_id"
    )
    rows = deduplicate_by_id(docs.select(*id_and_text(), struct("*").alias("row")))
    return (
        Lookup(duplicates, ["doc_id"])
        .attach(rows)
        .filter(col("component_id").isNull())
        .select("row.*")
    )


def _build_profiles(
    texts: DataFrame, sizes: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Build profiles for documents that share enough shingles with others to be link candidates."""
    buckets = _POSTINGS_LAYOUT.bucket_count(
        texts.sparkSession, sum_column(sizes, "n_shingles")
    )
    frequent = _find_frequent_shingles(sizes)
    postings = texts.mapInArrow(
        partial(_emit_postings, shingle_words, frequent, buckets),
        _POSTINGS_LAYOUT.schema,
    )
    memberships = postings.groupBy("bucket").applyInArrow(
        lambda packed: _build_posting_lists(packed, frequent, buckets),
        _MEMBERSHIPS_LAYOUT.schema,
    )
    sizes = sizes.select((col("lot") % buckets).alias("bucket"), "doc_id", "n_shingles")
    cogrouped = memberships.groupBy("bucket").cogroup(sizes.groupBy("bucket"))
    return cogrouped.applyInArrow(
        lambda packed, doc_sizes: _assemble_bucket_profiles(
            packed, doc_sizes, threshold
        ),
        _PROFILE_SCHEMA,
    )


def _find_frequent_shingles(sizes: DataFrame) -> _FrequentShingles:
    sample = sizes.select(explode("sampled").alias("shingle"), "lot")
    shingle_counts = sample.groupBy("shingle").agg(
        count("*").alias("count"), F.min("lot").alias("host")
    )
    top = shingle_counts.filter(col("count") >= FREQUENT_IN_SAMPLE).orderBy(
        desc("count"), "shingle"
    )
    shingles, counts, block_keys = (
        column.to_numpy() for column in top.limit(FREQUENT_SHINGLES).toArrow().columns
    )
    order = np.argsort(shingles := shingles.view(np.uint64))
    return _FrequentShingles(
        shingles[order],
        _list_ids(counts / SAMPLED_SHARE, shingles)[order],
        block_keys[order],
    )


def _find_class_components(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``signature``, ``component_id`` and per-document ``n_links`` for each class that has links."""
    classes = stage_as_parquet(_build_equivalence_classes(profiles, threshold))
    tiles = (
        _tiles(classes)
        .repartition(shuffle_partitions(classes.sparkSession), "tile")
        .groupBy("tile")
    )
    tile_links = tiles.applyInArrow(
        lambda tile: _search_tile(tile, threshold), "node long, root long, links long"
    )
    all_links = stage_as_parquet(
        tile_links.union(_find_guaranteed_links(classes, threshold))
    )
    link_counts = all_links.groupBy("node").agg(F.sum("links").alias("n_links"))
    linked = classes.join(link_counts, "node").join(
        connected_components(all_links.select("node", "root")), "node", "left"
    )
    return linked.select(
        "signature", coalesce("root", "node").alias("component_id"), "n_links"
    )


def _build_equivalence_classes(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per distinct profile, with its smallest ID as ``node``, its ``copies`` and any ``clique``."""

    @arrow_udf("long")
    def overlap(list_ids: pa.Array, weights: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _weighted_overlap,
                list_ids.to_pylist(),
                weights.to_pylist(),
                others.to_pylist(),
            ),
            pa.int64(),
        )

    cluster_key = array_min("hosts").alias("home")
    centre = F.max(struct("centrality", "shared", "list_ids")).alias("centre")
    clusters = (
        profiles.groupBy(cluster_key)
        .agg(count("*").alias("members"), centre)
        .filter(col("members") >= CROWD)
    )
    profile_aggs = [
        first(name).alias(name)
        for name in ("size", "shared", "list_ids", "weights", "hosts")
    ]
    classes = profiles.groupBy("signature").agg(
        F.min("doc_id").alias("node"), count("*").alias("copies"), *profile_aggs
    )
    with_centre = Lookup(clusters, ["home"]).attach(classes.select("*", cluster_key))
    # Two documents overlap by at least the sum of their overlaps with the centre, minus its shared shingle count.
    min_overlap = 2 * overlap("list_ids", "weights", "centre.list_ids") - col(
        "centre.shared"
    )
    clique = when(
        _meets_threshold(min_overlap, 2 * col("size"), threshold), col("home")
    )
    return with_centre.select(*classes.columns, clique.alias("clique"))


def _find_guaranteed_links(classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Count links that need no search: those within a clique, or else within a class with enough shared shingles."""
    by_clique = classes.filter(isnotnull("clique")).groupBy("clique")
    cliques = Lookup(
        by_clique.agg(F.min("node").alias("root"), F.sum("copies").alias("members")),
        ["clique"],
    )
    self_similar = classes.filter(
        _meets_threshold(col("shared"), 2 * col("size"), threshold)
    ).select("node", "copies", "clique")
    links = (coalesce("members", "copies") - 1).alias("links")
    return (
        cliques.attach(self_similar)
        .select("node", coalesce("root", "node"), links)
        .filter(col("links") > 0)
    )


def _tiles(classes: DataFrame) -> DataFrame:
    """Replicate each class to its blocks and hash-partition each block into sides. Each pair of sides is a tile.

    The last sides of a block hold its largest clique, the ``core``. They are paired only with non-core sides.
    """
    exploded = classes.drop("signature", "shared").withColumn(
        "host", explode(array_distinct("hosts"))
    )
    load = F.sum(
        greatest(octet_length("list_ids"), lit(TILE_BYTES // TILE_CLASSES))
    ).alias("load")
    clique_stats = exploded.groupBy("host", "clique").agg(
        count("*").alias("visitors"), load
    )
    core = F.max(when(isnotnull("clique"), struct("load", "clique")))
    core_load = coalesce(core["load"], lit(0))
    block_stats = clique_stats.groupBy("host").agg(
        F.sum("visitors").alias("visitors"),
        core["clique"].alias("core"),
        ceil(core_load / TILE_BYTES).alias("core_sides"),
        ceil((F.sum("load") - core_load) / TILE_BYTES).alias("fringe_sides"),
    )
    candidates = Lookup(
        block_stats.filter("visitors > 1 and fringe_sides > 0"), ["host"]
    ).attach(exploded, "inner")
    in_core = col("clique") == col("core")
    node_hash = xxhash64("node")
    fringe_sides = col("fringe_sides")
    core_sides = col("core_sides")
    side = when(in_core, fringe_sides + pmod(node_hash, core_sides)).otherwise(
        pmod(node_hash, fringe_sides)
    )
    paired_sides = sequence(
        lit(0), fringe_sides + when(in_core, 0).otherwise(core_sides) - 1
    )
    replicated = candidates.select(
        *exploded.columns, side.alias("side"), explode(paired_sides).alias("facing")
    )
    return replicated.withColumn(
        "tile",
        concat_ws(" ", "host", least("side", "facing"), greatest("side", "facing")),
    )


def _weighted_overlap(
    list_ids: bytes, weights: bytes, others: bytes | None
) -> int | None:
    if others is None:
        return None
    is_common, _ = binary_search(
        np.frombuffer(others, np.uint64), np.frombuffer(list_ids, np.uint64)
    )
    return np.frombuffer(weights, np.int32)[is_common].sum()


def _meets_threshold(overlap, size_sum, threshold: Fraction):
    """Check whether an overlap meets the Jaccard threshold using integer arithmetic. Accepts arrays or columns."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _sampling_hashes(doc_ids: np.ndarray) -> np.ndarray:
    """Hash document IDs to 63 bits. The lowest hashes are sampled, and a list's minimum hash is its blocking key."""
    return mix64(doc_ids) >> 1


def _list_ids(lengths: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Build IDs that sort short posting lists first, with the log length in the top byte and a digest in the rest."""
    return (4 * np.log2(lengths)).astype(np.uint64) << 56 | digests >> 8


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of every text, and the source row index of each hash."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    spans = np.clip(words.counts, 1, shingle_words)
    counts = words.counts - spans + 1
    shingles = words.span_hashes(
        concat_ranges(words.offsets[:-1], counts), np.repeat(spans, counts)
    )
    offsets = counts_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    rows = offsets_to_row_indices(offsets)
    distinct = runs(shingles, rows)[:-1]
    return shingles[distinct], rows[distinct]


def _compute_shingle_stats(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        shingles, rows = _shingle_sets(batch["text"], shingle_words)
        sizes = np.bincount(rows, minlength=len(batch))
        doc_hashes = _sampling_hashes(batch["doc_id"].to_numpy()).view(np.int64)
        is_sampled = doc_hashes < SAMPLED_SHARE * 2.0**63
        sampled = to_list_array(
            counts_to_offsets(sizes * is_sampled),
            shingles[is_sampled[rows]].view(np.int64),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "lot": doc_hashes,
                "sampled": sampled,
            }
        )


def _emit_postings(
    shingle_words: int,
    frequent: _FrequentShingles,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield postings bucketed by shingle. Frequent shingles are bucketed by document instead to avoid skew."""
    for batch in split_batches_by_bytes(batches):
        shingles, rows = _shingle_sets(batch["text"], shingle_words)
        doc_ids = batch["doc_id"].to_numpy()
        bucket_keys = np.where(
            binary_search(frequent.shingles, shingles)[0],
            _sampling_hashes(doc_ids)[rows],
            shingles,
        )
        yield _POSTINGS_LAYOUT.pack(bucket_keys, buckets, shingles, doc_ids[rows])


def _build_posting_lists(
    packed: pa.Table, frequent: _FrequentShingles, buckets: int
) -> pa.Table:
    """Build one bucket's posting lists and return the memberships of the shared lists, bucketed by document."""
    shingles, doc_ids = _POSTINGS_LAYOUT.unpack(packed)
    order = np.argsort(shingles)
    shingles = shingles[order]
    doc_ids = doc_ids[order]
    offsets = runs(shingles)
    starts, lengths = offsets[:-1], np.diff(offsets)
    is_frequent, frequent_indices = binary_search(frequent.shingles, shingles[starts])
    is_shared = is_frequent | (lengths > 1)
    doc_ids, lengths = (
        doc_ids[concat_ranges(starts[is_shared], lengths[is_shared])],
        lengths[is_shared],
    )

    starts = counts_to_offsets(lengths)[:-1]
    doc_hashes = _sampling_hashes(doc_ids)
    list_ids = _list_ids(lengths, np.add.reduceat(doc_hashes, starts))
    block_keys = np.minimum.reduceat(doc_hashes, starts)
    list_ids[is_frequent[is_shared]] = frequent.list_ids[frequent_indices[is_frequent]]
    block_keys[is_frequent[is_shared]] = frequent.hosts[frequent_indices[is_frequent]]

    _, distinct, weights = np.unique(list_ids, return_index=True, return_counts=True)
    members = concat_ranges(starts[distinct], lengths[distinct])
    list_columns = [
        np.repeat(values, lengths[distinct])
        for values in (list_ids[distinct], block_keys[distinct], weights)
    ]
    return pa.table(
        _MEMBERSHIPS_LAYOUT.pack(
            doc_hashes[members], buckets, doc_ids[members], *list_columns
        )
    )


def _assemble_bucket_profiles(
    packed: pa.Table, doc_sizes: pa.Table, threshold: Fraction
) -> pa.Table:
    """Assemble the document profiles of one bucket.

    ``hosts`` holds the blocking keys of the prefix. A list is in the prefix if its weight plus that of all later
    lists is enough to meet the threshold.
    """
    doc_ids, list_ids, block_keys, weights = _MEMBERSHIPS_LAYOUT.unpack(packed)
    order = np.lexsort([list_ids, doc_ids])
    run_offsets = runs(doc_ids[order], list_ids[order])
    weights = row_sums(weights[order], run_offsets)
    distinct = order[run_offsets[:-1]]
    doc_ids, list_ids, block_keys = (
        doc_ids[distinct],
        list_ids[distinct],
        block_keys[distinct],
    )

    offsets = runs(doc_ids)
    rows = offsets_to_row_indices(offsets)
    doc_ids = doc_ids[offsets[:-1]]
    cum_weights = counts_to_offsets(weights)
    sizes = (
        doc_sizes["n_shingles"]
        .take(pc.index_in(pa.array(doc_ids), doc_sizes["doc_id"]))
        .to_numpy()
    )
    in_prefix = (
        cum_weights[offsets[1:]][rows] - cum_weights[:-1]
    ) * threshold.denominator >= sizes[rows] * threshold.numerator
    prefix_lengths = row_sums(in_prefix, offsets)
    signatures = [
        xxhash.xxh3_128_digest(list_ids[start:stop], seed=size)
        for (start, stop), size in zip(pairwise(offsets.tolist()), sizes.tolist())
    ]
    profiles = {
        "doc_id": doc_ids,
        "signature": pa.array(signatures, pa.binary()),
        "size": sizes,
        "shared": np.diff(cum_weights[offsets]),
        "centrality": row_sums(weights * (list_ids >> 56).view(np.int64), offsets)
        / sizes,
        "list_ids": to_binary_array(list_ids, 8 * offsets),
        "weights": to_binary_array(weights.astype(np.int32), 4 * offsets),
        "hosts": to_list_array(
            counts_to_offsets(prefix_lengths), block_keys[in_prefix]
        ),
    }
    return pa.table(profiles).filter(prefix_lengths > 0)


def _search_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the linked document count and spanning tree root for each class with links in a tile."""
    tile = tile.sort_by([("size", "ascending"), ("node", "ascending")])
    nodes, copies, sides = (
        tile[name].to_numpy() for name in ("node", "copies", "side")
    )
    roots = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    for side in np.unique(sides):
        probe_rows = np.flatnonzero(tile["facing"].to_numpy() == side)
        indexed_rows = np.flatnonzero(sides == side)
        for probe, matches in _find_similar_rows(
            tile, probe_rows, indexed_rows, threshold
        ):
            link_counts[probe] += copies[matches].sum()
            link_counts[matches] += copies[probe]
            merged_roots = np.unique(np.append(roots[matches], roots[probe]))
            roots[binary_search(merged_roots, roots)[0]] = merged_roots[0]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _find_similar_rows(
    tile: pa.Table,
    probe_rows: np.ndarray,
    indexed_rows: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield probe rows with the earlier indexed rows they link to. The tile must be sorted by size.

    Two classes may share several blocks. To avoid double counting, their link is reported only in the block of their
    rarest common list. Links within a clique are skipped because they are counted separately.
    """
    list_ids = [
        np.frombuffer(value, np.uint64) for value in tile["list_ids"].to_pylist()
    ]
    sizes = tile["size"].to_numpy()
    block_key = tile["host"][0].as_py()
    cliques = pc.coalesce(
        tile["clique"], pa.array(-1 - np.arange(len(tile)))
    ).to_numpy()
    index = InvertedIndex([list_ids[row] for row in indexed_rows])
    indexed_sizes = sizes[indexed_rows]
    for probe in probe_rows:
        size = int(sizes[probe])
        candidates = range(
            np.searchsorted(indexed_sizes, math.ceil(threshold * size)),
            np.searchsorted(indexed_rows, probe),
        )
        if not candidates:
            continue
        min_overlap = math.ceil(
            threshold / (1 + threshold) * (size + int(indexed_sizes[candidates.start]))
        )
        weights = np.frombuffer(tile["weights"][probe].as_py(), np.int32)
        matches, overlaps = index.search(
            list_ids[probe], weights, min_overlap, candidates
        )
        matches = matches[
            _meets_threshold(overlaps, size + indexed_sizes[matches], threshold)
        ]
        matches = matches[cliques[indexed_rows[matches]] != cliques[probe]]
        in_block = tile["hosts"][probe].values.to_numpy() == block_key
        if len(matches) and not in_block.all():
            matches = matches[
                in_block[index.first_held(list_ids[probe][: len(in_block)], matches)]
            ]
        if len(matches):
            yield probe, indexed_rows[matches]
