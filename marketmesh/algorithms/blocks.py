"""A graph as a block-partitioned sparse matrix, for iterations with small numeric messages.

Joining on vertex shuffles and sorts one row per arc in every step. Instead, a routing table fixes
the order of the vertices shared by each pair of blocks, so a step shuffles only arrays of values.
"""

from __future__ import annotations

import io
import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketmesh.algorithms import adjacency
from marketmesh.algorithms.numbering import NumberedGraph
from marketmesh.operators import skew
from marketmesh.session import SHUFFLE_PARTITIONS, static_partition_count, settings
from marketmesh.storage.package import ship_package
from marketmesh.storage.scratch import MaterializedResult, save

# A task holds one block in memory, so larger graphs use more blocks rather than larger ones.
MAX_BLOCK_EDGES = 4_000_000

# Approximate number of edges a task buffers before sending them to their blocks as arrays.
_BUNDLE_EDGES = 1_000_000

Arrays = dict[str, np.ndarray]

# (destination block, array name, array)
ArrayMessage = tuple[int, str, np.ndarray]

_SQUEEZED = struct.Struct("<3sQ")
_PARCELS_DDL = "block int, sender int, name string, data binary"
_PARCELS = pa.schema(
    {
        "block": pa.int32(),
        "sender": pa.int32(),
        "name": pa.string(),
        "data": pa.binary(),
    }
)


@dataclass(frozen=True)
class Block:
    """A graph partition: its ``vertices`` in ascending order and the links stored with them.

    A link aggregates the edges between a ``near`` endpoint (an index into ``vertices``) and a
    ``far`` endpoint: ``outward`` counts near-to-far edges and ``inward`` the reverse. Far endpoints
    are indexed by owning block, with offsets in ``far_cuts``. ``shared`` holds the indices of the
    local vertices that each block references as far endpoints, with offsets in ``shared_cuts``.
    """

    vertices: np.ndarray
    near: np.ndarray
    far: np.ndarray
    outward: np.ndarray
    inward: np.ndarray
    is_loop: np.ndarray
    far_cuts: np.ndarray
    shared: np.ndarray
    shared_cuts: np.ndarray


class Superstep(Protocol):
    """One round of message passing. State is one array per column, in the block's vertex order."""

    def send(self, block: Block, state: Arrays) -> Iterable[ArrayMessage]:
        """Return this block's outgoing messages, including those addressed to itself."""

    def receive(self, block: Block, state: Arrays, inbox: Arrays) -> Arrays:
        """Return the updated columns. Same-name messages arrive concatenated in sender order."""


def split_by_block(
    name: str, values: np.ndarray, offsets: np.ndarray
) -> Iterator[ArrayMessage]:
    """Split an array along its last axis into one message per block."""
    for dst_block, chunk in enumerate(np.split(values, offsets[1:-1], axis=-1)):
        yield dst_block, name, chunk


def filter_by_name(messages: DataFrame, *names: str) -> DataFrame:
    """Return the messages matching any of ``names``, with an optional numeric suffix."""
    return messages.where(col("name").rlike(rf"^({'|'.join(names)})( \d+)?$"))


def collect(messages: DataFrame) -> Arrays:
    """Collect a bounded set of messages to the driver, concatenated by name in sender order."""
    return _unpack(messages.toArrow())


class BlockedGraph:
    """Context manager that caches a graph's blocks. Results must be materialized before it exits.

    Vertices are hash-partitioned into blocks. An edge is stored with its source, unless the source
    is the larger hub of the two endpoints. This spreads a hub's edges over its neighbours' blocks.
    """

    def __init__(self, graph: NumberedGraph, edge_cost: int = 1):
        """Partition the graph. ``edge_cost`` divides the maximum block size, for large messages."""
        self._spark = graph.edges.sparkSession
        ship_package(self._spark)
        # Fewer blocks mean less replication, as more neighbours share one copy of a vertex's values.
        parallelism = min(
            static_partition_count(self._spark),
            self._spark.sparkContext.defaultParallelism,
        )
        blocks_per_wave = max(
            1,
            min(parallelism, ceil(2 * graph.edge_count / adjacency.MIN_PARTITION_ARCS)),
        )
        min_blocks = graph.edge_count * edge_cost / MAX_BLOCK_EDGES
        self.count = count = blocks_per_wave * max(
            1, ceil(min_blocks / blocks_per_wave)
        )
        self._settings = adjacency.STEP_SETTINGS | {SHUFFLE_PARTITIONS: str(count)}
        self._latest: MaterializedResult | None = None

        vertices = graph.vertices.select(
            "vertex", self._block_of("vertex").alias("block")
        )
        packed_edges = self._placed_edges(graph).mapInArrow(
            lambda batches: _pack_edges(batches, count), _PARCELS_DDL
        )
        cogrouped = self._by_block(vertices).cogroup(self._by_block(packed_edges))
        links = cogrouped.applyInArrow(
            lambda key, vertex_rows, edges: _pack_byte_shuffled(
                key, _build_links(key[0].as_py(), vertex_rows, edges, count)
            ),
            _PARCELS_DDL,
        )
        routed_blocks = self._by_block(links).applyInArrow(
            lambda key, messages: _pack_byte_shuffled(
                key, _build_routing_table(key[0].as_py(), _unpack(messages), count)
            ),
            _PARCELS_DDL,
        )
        self._blocks = routed_blocks.repartitionById(
            count, "block"
        ).sortWithinPartitions("block")

    def __enter__(self) -> BlockedGraph:
        with settings(self._spark, self._settings):
            self._blocks.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def run(
        self, state: DataFrame, steps: Sequence[Superstep], *extra_columns: str
    ) -> DataFrame:
        """Apply one or more supersteps, at one shuffle each, and return the resulting state.

        ``state`` needs one row without nulls per ``vertex`` of the graph; other rows are dropped.
        ``extra_columns`` declares new columns returned by the last step, such as ``"gain double"``.
        """
        state_columns = [name for name in state.columns if name != "vertex"]
        output_ddl = ", ".join([*map(" ".join, state.dtypes), *extra_columns])
        schema = to_arrow_schema(StructType.fromDDL(output_ddl))
        df = state.withColumn("block", self._block_of("vertex"))
        for prev_step, next_step in zip([None, *steps], [*steps, None]):
            cogrouped = self._blocks.groupBy("block").cogroup(self._by_block(df))
            superstep_fn = _make_superstep_function(
                prev_step, next_step, state_columns, schema
            )
            df = cogrouped.applyInArrow(
                superstep_fn, _PARCELS_DDL if next_step else output_ddl
            )
        return df

    def load(self, df: DataFrame, to_arrays: Callable[[pa.Table], Arrays]) -> DataFrame:
        """Build each block's messages with ``to_arrays`` from its rows, one per ``vertex``, sorted."""

        def load_block(key, vertex_rows):
            arrays = to_arrays(vertex_rows.sort_by("vertex"))
            return _pack_byte_shuffled(
                key, ((key[0].as_py(), *item) for item in arrays.items())
            )

        assigned = df.withColumn("block", self._block_of("vertex"))
        return self._by_block(assigned).applyInArrow(load_block, _PARCELS_DDL)

    def relay(
        self,
        messages: DataFrame,
        block_fn: Callable[[int, Block, Arrays], Iterable[ArrayMessage]],
    ) -> DataFrame:
        """Apply ``block_fn(block_id, block, inbox)`` per block and return the messages it emits.

        Unlike ``run``, this supports state that is not one scalar per vertex and column.
        """

        def process_block(key, layout, received):
            if not layout.num_rows:
                return _PARCELS.empty_table()
            return _pack_byte_shuffled(
                key,
                block_fn(key[0].as_py(), Block(**_unpack(layout)), _unpack(received)),
            )

        cogrouped = self._blocks.groupBy("block").cogroup(self._by_block(messages))
        return cogrouped.applyInArrow(process_block, _PARCELS_DDL)

    def unload(
        self,
        messages: DataFrame,
        block_fn: Callable[[Block, Arrays], Arrays],
        columns: str,
    ) -> DataFrame:
        """Return each ``vertex`` with the DDL ``columns`` that ``block_fn`` computes from an inbox."""
        output_ddl = f"vertex long, {columns}"
        schema = to_arrow_schema(StructType.fromDDL(output_ddl))

        def unload_block(layout, received):
            if not layout.num_rows:
                return schema.empty_table()
            block = Block(**_unpack(layout))
            return pa.table(
                block_fn(block, _unpack(received)) | {"vertex": block.vertices}, schema
            )

        cogrouped = self._blocks.groupBy("block").cogroup(self._by_block(messages))
        return cogrouped.applyInArrow(unload_block, output_ddl)

    def keep(self, state: DataFrame, **measures: Column) -> MaterializedResult:
        """Execute the pending steps, materialize ``state``, and clean up their shuffle files."""
        with settings(self._spark, self._settings):
            return save(state, **measures)

    def advance(self, state: DataFrame, **measures: Column) -> MaterializedResult:
        """Materialize ``state`` with ``keep`` and discard the previous call's result."""
        previous, self._latest = self._latest, self.keep(state, **measures)
        if previous is not None:
            previous.discard()
        return self._latest

    def _block_of(self, vertex: Column | str) -> Column:
        return pmod(xxhash64(vertex), lit(self.count)).cast("int")

    def _by_block(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(self.count, "block").groupBy("block")

    def _placed_edges(self, graph: NumberedGraph) -> DataFrame:
        edges, is_inward = graph.edges, lit(False)
        if graph.top_degree > skew.PIECE_ROWS:
            degrees = graph.vertices.selectExpr("vertex", "degree AS size")
            hubs = save(
                skew.select_largest_keys(degrees, ["vertex"], skew.PIECE_ROWS)
            ).rows
            for endpoint in ("src", "dst"):
                edges = edges.join(
                    broadcast(hubs.toDF(endpoint, f"{endpoint}_size")), endpoint, "left"
                )
            is_inward = expr("coalesce(src_size, 0) > coalesce(dst_size, 0)")
        near = when(is_inward, col("dst")).otherwise(col("src"))
        far = when(is_inward, col("src")).otherwise(col("dst"))
        assigned = edges.select(
            near, far, is_inward, self._block_of(near), self._block_of(far)
        )
        return assigned.toDF("near", "far", "is_inward", "block", "far_block")


def _pack_edges(
    batches: Iterable[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Pack each block's edges as four-row arrays: ``near``, ``far``, ``is_inward``, ``far_block``."""
    rows_seen = 0

    def assign_buffer_id(batch: pa.RecordBatch) -> int:
        nonlocal rows_seen
        rows_seen += batch.num_rows
        return rows_seen // _BUNDLE_EDGES

    for _, buffered_batches in groupby(batches, assign_buffer_id):
        edges = pa.Table.from_batches(list(buffered_batches))
        columns = (
            edges[name].to_numpy() for name in ("near", "far", "is_inward", "far_block")
        )
        block_ids = edges["block"].to_numpy()
        order = np.lexsort([edges["far"].to_numpy(), block_ids])
        offsets = np.searchsorted(block_ids[order], np.arange(count + 1))
        messages = split_by_block(
            "edges", np.stack([column[order] for column in columns]), offsets
        )
        flattened = (
            (dst_block, name, values.ravel()) for dst_block, name, values in messages
        )
        yield from _pack_byte_shuffled((pa.scalar(-1),), flattened).to_batches()


def _build_links(
    number: int, vertex_rows: pa.Table, packed_edges: pa.Table, count: int
) -> Iterator[ArrayMessage]:
    """Aggregate a block's edges into links and send each block the far endpoints that it owns."""
    vertices = np.sort(vertex_rows["vertex"].to_numpy())
    edges = (
        _deserialize_array(data.as_py()).reshape(4, -1) for data in packed_edges["data"]
    )
    near, far, is_inward, far_block = np.hstack([np.empty((4, 0), np.int64), *edges])
    far_vertices, far = np.unique(far, return_inverse=True)
    owners = np.zeros(len(far_vertices), np.int32)
    owners[far] = far_block
    owner_order = np.argsort(owners, kind="stable")
    far_vertices = far_vertices[owner_order]
    far = np.argsort(owner_order)[far]
    far_offsets = np.searchsorted(owners[owner_order], np.arange(count + 1))

    near = np.searchsorted(vertices, near)
    pair_keys, link_ids = np.unique(far * len(vertices) + near, return_inverse=True)
    far, near = np.divmod(pair_keys, len(vertices))
    is_inward = is_inward > 0
    is_loop = far_vertices[far] == vertices[near]
    outward = np.bincount(link_ids[~is_inward], minlength=len(pair_keys))
    inward = np.where(
        is_loop, outward, np.bincount(link_ids[is_inward], minlength=len(pair_keys))
    )

    links = {
        "near": near,
        "far": far,
        "outward": outward,
        "inward": inward,
        "is_loop": is_loop,
    }
    for name, values in (
        links | {"vertices": vertices, "far_cuts": far_offsets}
    ).items():
        yield number, name, values
    yield from split_by_block("wanted", far_vertices, far_offsets)
    yield from split_by_block(
        "wanted_by", np.full(len(far_vertices), number), far_offsets
    )


def _build_routing_table(
    number: int, arrays: Arrays, count: int
) -> Iterator[ArrayMessage]:
    """Add a block's routing table: the local indices of the vertices requested by each block."""
    arrays["shared"] = np.searchsorted(arrays["vertices"], arrays.pop("wanted"))
    arrays["shared_cuts"] = np.searchsorted(
        arrays.pop("wanted_by"), np.arange(count + 1)
    )
    return ((number, name, values) for name, values in arrays.items())


def _make_superstep_function(
    prev_step: Superstep | None,
    next_step: Superstep | None,
    state_columns: list[str],
    schema: pa.Schema,
):
    """Build the function run between shuffles: receive ``prev_step``, then send ``next_step``.

    State is read from rows before the first step and returned as rows after the last. In between,
    each block carries it forward in messages to itself.
    """

    def run_superstep(key, layout, received):
        if not layout.num_rows:
            return (_PARCELS if next_step else schema).empty_table()
        block = Block(**_unpack(layout))
        if prev_step:
            inbox = _unpack(received)
            state = {name: inbox.pop(f"own {name}") for name in state_columns}
            state |= prev_step.receive(block, state, inbox)
            inbox.clear()
        else:
            rows = received.sort_by("vertex")
            row_indices = np.searchsorted(rows["vertex"].to_numpy(), block.vertices)
            state = {name: rows[name].to_numpy()[row_indices] for name in state_columns}
        if not next_step:
            return pa.table(state | {"vertex": block.vertices}, schema)
        state_messages = [
            (key[0].as_py(), f"own {name}", state[name]) for name in state_columns
        ]
        return _pack(key, [*state_messages, *next_step.send(block, state)])

    return run_superstep


def _serialize_array(values: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), values)
    return buffer.getvalue()


def _serialize_byte_shuffled(values: np.ndarray) -> bytes:
    """Serialize an array with zstd, grouping bytes by position first to improve compression."""
    if values.ndim > 1 or not values.size:
        return _serialize_array(values)
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    compressed = (
        pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes.copy()
    )
    return b"".join(
        [_SQUEEZED.pack(values.dtype.str.encode(), values.nbytes), *compressed]
    )


def _deserialize_array(data: bytes) -> np.ndarray:
    if data.startswith(np.lib.format.MAGIC_PREFIX):
        values = np.load(io.BytesIO(data))
    else:
        dtype_code, size = _SQUEEZED.unpack_from(data)
        dtype = np.dtype(dtype_code.decode())
        planes = pa.decompress(data[_SQUEEZED.size :], size, "zstd")
        planes = np.frombuffer(planes, np.uint8).reshape(dtype.itemsize, -1)
        values = np.stack(list(planes), axis=1).view(dtype).ravel()
    return values.astype(np.int64) if values.dtype.kind == "u" else values


def _pack_byte_shuffled(
    key: tuple[pa.Scalar], messages: Iterable[ArrayMessage]
) -> pa.Table:
    return _pack(key, messages, _serialize_byte_shuffled)


def _pack(
    key: tuple[pa.Scalar],
    messages: Iterable[ArrayMessage],
    serialize: Callable[[np.ndarray], bytes] = _serialize_array,
) -> pa.Table:
    """Serialize one row per message, downcasting non-negative integers to the smallest dtype."""
    sender, rows = key[0].as_py(), []
    for dst_block, name, values in messages:
        if values.dtype.kind == "i" and values.min(initial=0) == 0:
            values = values.astype(np.min_scalar_type(values.max(initial=0)))
        # Keep empty self-addressed messages so that every name is present in the block's inbox.
        if values.size or dst_block == sender:
            data = serialize(np.ascontiguousarray(values))
            rows.append(
                {"block": dst_block, "sender": sender, "name": name, "data": data}
            )
    return pa.Table.from_pylist(rows, _PARCELS)


def _unpack(messages: pa.Table) -> Arrays:
    chunks_by_name = defaultdict(list)
    names = messages["name"].to_pylist()
    data = messages["data"]
    for row in np.argsort(messages["sender"].to_numpy()):
        chunks_by_name[names[row]].append(_deserialize_array(data[row].as_py()))
    return {
        name: np.concatenate(chunks, axis=-1) if len(chunks) > 1 else chunks[0]
        for name, chunks in chunks_by_name.items()
    }
