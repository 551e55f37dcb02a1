"""Near-duplicate detection for embeddings: join vectors on shared spherical-cap filters, then verify exactly."""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, FloatType

from thumbcast.frames import collect_small
from thumbcast.llm.batches import (
    Batches,
    map_batches,
    pack_lists,
    group_slices,
    unpack_lists,
)
from thumbcast.llm.cap_filters import CapFilters, design_filters, normalize_rows
from thumbcast.llm.graph import connected_components, spanning_stars
from thumbcast.llm.rows import join_salted, repartition_for_parallelism
from thumbcast.workspace import materialize

_DECODE_ROWS = 1024
_FILTER_BITS = 44
_MATCH_COLUMNS = ("vertex", "n_links", "neighbour")


def group_similar_embeddings(
    embeddings: DataFrame,
    *,
    threshold: float = 0.95,
    recall: float = 0.9999,
    tile_rows: int = 1024,
    seed: int = 42,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if they share a filter and their cosine similarity, in double precision, is at least
    ``threshold``. ``component_id`` is the smallest id in the row's connected component. A pair exactly at the threshold
    is found with probability ``recall``, more similar pairs with higher probability, and identical vectors always. This
    holds at any scale, since larger tables get more selective filters, and as many more as the recall requires.

    Identical vectors are deduplicated before comparison. Skewed filters are split into tiles of about ``tile_rows`` by
    ``tile_rows``, which emit link counts and spanning stars instead of pairs. Each pair is counted in its largest
    shared filter, so a cluster of near-duplicates that all pass one filter is not also shuffled to its other filters.
    Workers decode one code at a time, which takes under 100 MB even with 100 million vectors of 768 dimensions.

    Vectors that are null, empty, zero or contain a null or non-finite element are never linked, nor are vectors of
    different dimensions. Duplicate rows link to each other, and each gets an output row. A row with a null id can be
    linked, but never supplies a component id and is not kept. Empty input gives an empty result, and other columns are
    ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and tile_rows > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and a tile needs a row"
        )
    vector = _valid_vector_or_null(embeddings, vector_column)
    rows = embeddings.select(col(id_column).alias("vec_id"), vector.alias("vector"))
    # This 128-bit digest is the join key from rows to their distinct vector, so vectors are shuffled only once.
    rows = rows.withColumn(
        "digest", struct(xxhash64("vector"), xxhash64(lit(seed), reverse("vector")))
    )
    distinct = rows.filter(col("vector").isNotNull()).groupBy("digest")
    distinct = distinct.agg(
        F.min("vec_id").alias("id"),
        count("*").alias("copies"),
        F.min("vector").alias("vector"),
    )
    distinct = materialize(
        distinct.withColumn("vertex", monotonically_increasing_id()), "distinct-vectors"
    )

    lengths = collect_small(
        distinct.groupBy(size("vector").alias("length")).count(), "vector lengths"
    )
    designs = {
        row["length"]: design_filters(
            row["length"], row["count"], threshold, recall, seed
        )
        for row in lengths
    }
    verify = partial(_verify_tiles, threshold=threshold)
    matches = map_batches(
        _tiles(distinct, designs, tile_rows),
        verify,
        "vertex long, n_links long, neighbour long",
    )
    matches = materialize(matches, "verified-tiles")

    edges = matches.select(
        col("vertex").alias("a"), col("neighbour").alias("b")
    ).distinct()
    link_counts = matches.groupBy("vertex").agg(F.sum("n_links").alias("n_links"))
    vertices = connected_components(
        distinct.drop("vector").join(link_counts, "vertex", "left"), edges
    )
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    vector_results = vertices.select("digest", n_links.alias("n_links"), "component_id")
    component_id = coalesce("component_id", "vec_id")
    return join_salted(rows.drop("vector"), vector_results, "digest", "vec_id").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _valid_vector_or_null(embeddings: DataFrame, name: str) -> Column:
    """Return the vector if finite and non-zero, else null. Single precision is preserved to halve the shuffle size."""
    data_type = embeddings.select(name).schema[0].dataType
    is_float32 = (
        isinstance(data_type, ArrayType) and data_type.elementType == FloatType()
    )
    vector = col(name) if is_float32 else col(name).cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return when(is_finite & exists(vector, lambda value: value != 0), vector)


def _tiles(
    distinct: DataFrame, designs: Mapping[int, CapFilters], tile_rows: int
) -> DataFrame:
    """Replicate each vector and its ``earlier`` filters to every tile where it has candidate pairs, sorted by tile."""
    filter_lists = _find_shared_filters(distinct, designs)
    members = distinct.join(filter_lists, "vertex").join(
        _assign_tiles(filter_lists, tile_rows), "vertex"
    )
    members = members.select(
        "vertex", "copies", "vector", "filters", inline("visits")
    ).select(
        "vertex",
        "copies",
        "vector",
        F.slice("filters", 1, col("place")).alias("earlier"),
        "filter",
        "strip",
        explode(sequence(lit(0), col("partners") - 1)).alias("partner"),
    )
    tiles = members.withColumns(
        {"low": least("strip", "partner"), "high": greatest("strip", "partner")}
    )
    tile_keys = ["filter", "low", "high"]
    return (
        tiles.drop("partner").repartition(*tile_keys).sortWithinPartitions(*tile_keys)
    )


def _find_shared_filters(
    distinct: DataFrame, designs: Mapping[int, CapFilters]
) -> DataFrame:
    """Return the ``filters`` that each ``vertex`` shares with another vertex, ordered by descending member count."""
    vectors = repartition_for_parallelism(distinct.select("vertex", "vector"), "vertex")
    decoded = map_batches(
        vectors,
        partial(_decode_filters, designs=designs),
        "vertex long, filters array<long>",
    )
    members = materialize(decoded, "passed-filters").select(
        "vertex", explode("filters").alias("filter")
    )
    shared = materialize(
        members.groupBy("filter").count().filter(col("count") > 1), "shared-filters"
    )
    sorted_by_size = sort_array(collect_list(struct(-col("count"), "filter")))
    filter_lists = (
        members.join(shared, "filter")
        .groupBy("vertex")
        .agg(sorted_by_size["filter"].alias("filters"))
    )
    return materialize(filter_lists, "filter-lists")


def _assign_tiles(filter_lists: DataFrame, tile_rows: int) -> DataFrame:
    """Return tile assignments (``visits``) per ``vertex``: filter, list position, strip and partner strip count.

    A vertex's ``home`` is its first filter. Within each filter, the largest group sharing a different home is marked
    ``settled``: its internal pairs are counted in that home filter. The remaining vertices fill the leading strips,
    which are compared with all strips. Settled vertices are compared only with those leading strips, and are skipped
    if there are none. Assignments are computed on ids alone, before any vectors are shuffled.
    """
    home_filter = col("filters")[0].alias("home")
    members = filter_lists.select(
        "vertex", home_filter, posexplode("filters").alias("place", "filter")
    )
    non_home_group = when(col("home") != col("filter"), struct("count", "home"))
    groups = members.groupBy("filter", "home").count().groupBy("filter")
    groups = groups.agg(
        F.sum("count").alias("size"), F.max(non_home_group).alias("settled")
    )
    n_settled = zeroifnull("settled.count")
    layouts = groups.filter(col("size") > n_settled).select(
        "filter",
        col("settled.home").alias("settled_home"),
        ceil((col("size") - n_settled) / tile_rows).alias("open_strips"),
        ceil(n_settled / tile_rows).alias("settled_strips"),
    )
    is_settled = col("home") == col("settled_home")
    salt = xxhash64("vertex")
    open_strips = col("open_strips")
    strip = when(is_settled, open_strips + pmod(salt, "settled_strips")).otherwise(
        pmod(salt, open_strips)
    )
    n_partners = when(is_settled, open_strips).otherwise(
        open_strips + col("settled_strips")
    )
    assignment = struct(
        "filter", "place", strip.alias("strip"), n_partners.alias("partners")
    )
    return (
        members.join(layouts, "filter")
        .groupBy("vertex")
        .agg(collect_list(assignment).alias("visits"))
    )


def _decode_filters(batches: Batches, designs: Mapping[int, CapFilters]) -> Batches:
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(lengths).tolist():
            dimension_batch = batch.filter(lengths == dimension)
            for start in range(0, len(dimension_batch), _DECODE_ROWS):
                chunk = dimension_batch[start : start + _DECODE_ROWS]
                rows, filters = designs[dimension].decode(_extract_unit_vectors(chunk))
                filter_lists = pack_lists(
                    np.bincount(rows, minlength=len(chunk)),
                    filters + (dimension << _FILTER_BITS),
                )
                yield pa.record_batch(
                    [chunk["vertex"], filter_lists], ["vertex", "filters"]
                )


def _extract_unit_vectors(rows: pa.RecordBatch) -> np.ndarray:
    return normalize_rows(rows["vector"].flatten().to_numpy().reshape(len(rows), -1))


def _verify_tiles(batches: Batches, threshold: float) -> Batches:
    for tiles in _iter_complete_tiles(batches):
        if matches := [
            tile_matches
            for tile in tiles
            if (tile_matches := _verify_tile(tile, threshold))
        ]:
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*matches)], _MATCH_COLUMNS
            )


def _iter_complete_tiles(batches: Batches) -> Iterator[list[pa.RecordBatch]]:
    """Yield complete tiles from sorted batches. Each batch's last tile is buffered, as it may continue in the next."""
    buffered = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        tiles = [
            batch[run]
            for run in group_slices(
                *(batch[name].to_numpy() for name in ("filter", "low", "high"))
            )
        ]
        buffered = tiles[-1:]
        yield tiles[:-1]
    yield buffered


def _verify_tile(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, ...] | None:
    """Return the vertices with links counted in this tile, each with its linked row count and a connected vertex."""
    unit_vectors = _extract_unit_vectors(tile)
    strip = tile["strip"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(strip == low)
    right = np.flatnonzero(strip == high)

    lengths, earlier_filters = unpack_lists(tile["earlier"])
    _, filter_indices, counts = np.unique(
        earlier_filters, return_inverse=True, return_counts=True
    )
    if counts.max(initial=0) == len(tile):
        return None
    is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
    if low == high:
        is_similar = np.triu(is_similar, 1)
    if not is_similar.any():
        return None
    membership = np.zeros((len(tile), len(counts)), bool)
    membership[np.repeat(np.arange(len(tile)), lengths), filter_indices] = True
    membership = membership[:, counts > 1].astype(np.float32)
    a, b = np.nonzero(is_similar & (membership[left] @ membership[right].T == 0))
    a, b = left[a], right[b]

    copies = tile["copies"].to_numpy()
    vertices = tile["vertex"].to_numpy()
    n_links = (
        np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
    ).astype(np.int64)
    neighbours = vertices.copy()
    leaves, centres = spanning_stars(a, b)
    neighbours[leaves] = vertices[centres]
    has_links = n_links > 0
    return vertices[has_links], n_links[has_links], neighbours[has_links]
