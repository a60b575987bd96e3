"""Shuffle NumPy arrays between tasks as packets: rows of raw bytes that the JVM only has to copy.

A packet has an ``address``, a ``kind`` and a ``page``. All packets for an address are streamed to a
single kernel call, ordered by kind and page, so the kernel controls how much stays in memory.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from tastemesh.functions.arrow import GroupKey, KernelOutput, map_chunks, map_partitions

PACKET_SCHEMA = "address int, kind int, page int, content binary"

_PAGE_BYTES = 4 * 2**20
_LENGTH_BYTES = 4
# Arrow pads every part of a serialized batch to a multiple of this.
_WORD_BYTES = 8


class Packet(NamedTuple):
    """One row of a packet DataFrame."""

    address: int
    kind: int
    page: int
    content: bytes


class PackedTable(NamedTuple):
    """Packets produced by `pack_rows`, with the Arrow schema (``layout``) of the packed rows."""

    parcels: DataFrame
    layout: pa.Schema


def map_packets(
    packets_df: DataFrame,
    num_partitions: int,
    kernel: Callable[[int, Iterator[Packet]], KernelOutput],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Apply a kernel to each address's packets, assigning addresses to partitions round-robin."""

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> KernelOutput:
        packets = (
            Packet(*(v.as_py() for v in row))
            for b in batches
            for row in zip(*b.columns)
        )
        for address, group in groupby(packets, attrgetter("address")):
            yield from kernel(address, group)

    partitioned_df = packets_df.select(*Packet._fields).repartitionById(
        num_partitions, "address"
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions("address", "kind", "page"),
        apply_kernel,
        schema,
    )


def pack_table(
    df: DataFrame,
    address_col: str,
    sort_cols: Sequence[str] = (),
    may_drop_repeats: bool = False,
) -> PackedTable:
    """Pack rows into compressed packets by ``address_col`` to reduce shuffle size.

    Each address should have many rows. Compression is best when ``sort_cols`` are columns with
    repeated values.
    """
    arrow_schema = get_arrow_schema(df.drop(address_col))

    def pack_chunk(_: GroupKey, chunk: pa.Table) -> KernelOutput:
        if may_drop_repeats:
            chunk = chunk.group_by(chunk.column_names, use_threads=False).aggregate([])
        chunk = chunk.combine_chunks().sort_by(
            [(name, "ascending") for name in (address_col, *sort_cols)]
        )
        addresses, starts = np.unique(chunk[address_col].to_numpy(), return_index=True)
        for address, (start, end) in zip(
            addresses.tolist(), pairwise([*starts, len(chunk)])
        ):
            yield pack_rows(address, chunk[start:end], arrow_schema)

    return PackedTable(map_chunks(df, [], pack_chunk, PACKET_SCHEMA), arrow_schema)


def cogroup_packed(
    left: PackedTable,
    right: PackedTable,
    num_partitions: int,
    kernel: Callable[[pa.Table, pa.Table], KernelOutput],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Apply a kernel to the unpacked rows of each address present on both sides.

    The caller must bound the number of rows per address.
    """
    arrow_schemas = [left.layout, right.layout]

    def unpack_packet(packet: Packet) -> pa.RecordBatch:
        uncompressed_size = int.from_bytes(packet.content[:_LENGTH_BYTES])
        byte_planes = pa.decompress(
            packet.content[_LENGTH_BYTES:], uncompressed_size, "zstd"
        )
        words = np.column_stack(
            np.frombuffer(byte_planes, np.uint8).reshape(_WORD_BYTES, -1)
        )
        return pa.ipc.read_record_batch(
            pa.py_buffer(words.ravel()), arrow_schemas[packet.kind]
        )

    def apply_kernel(_: int, packets: Iterator[Packet]) -> KernelOutput:
        packets_by_kind = groupby(packets, attrgetter("kind"))
        tables = [
            pa.Table.from_batches(map(unpack_packet, group)).combine_chunks()
            for _, group in packets_by_kind
        ]
        if len(tables) == len(arrow_schemas):
            yield from kernel(*tables)

    tagged_dfs = [
        side.parcels.withColumn("kind", lit(kind))
        for kind, side in enumerate([left, right])
    ]
    return map_packets(
        tagged_dfs[0].union(tagged_dfs[1]), num_partitions, apply_kernel, schema
    )


def get_arrow_schema(df: DataFrame) -> pa.Schema:
    """Return the nullable Arrow schema used to pack a DataFrame's rows."""
    return to_arrow_schema(df.schema.toNullable())


def pack_rows(address: int, table: pa.Table, arrow_schema: pa.Schema) -> dict:
    """Serialize a non-empty table into one compressed, columnar packet.

    A byte shuffle groups the first bytes of all 8-byte words, then their second bytes and so on.
    Byte positions that are constant across values then compress to almost nothing.
    """
    (batch,) = (
        table.select(arrow_schema.names)
        .cast(arrow_schema)
        .combine_chunks()
        .to_batches()
    )
    byte_planes = (
        np.frombuffer(batch.serialize(), np.uint8).reshape(-1, _WORD_BYTES).T.ravel()
    )
    content = len(byte_planes).to_bytes(_LENGTH_BYTES) + pa.compress(
        byte_planes, "zstd", asbytes=True
    )
    return {"address": [address], "kind": [0], "page": [0], "content": [content]}


def pack_array_pages(address: int, kind: int, values: np.ndarray) -> KernelOutput:
    """Split an array's bytes into one or more packets of at most a few megabytes each."""
    content = values.reshape(-1).view(np.uint8)
    for page, start in enumerate(range(0, max(len(content), 1), _PAGE_BYTES)):
        page_content = content[start : start + _PAGE_BYTES].tobytes()
        yield {
            "address": [address],
            "kind": [kind],
            "page": [page],
            "content": [page_content],
        }


def pack_records_by_address(
    addresses: np.ndarray, records: np.ndarray, max_records: int | None = None
) -> dict:
    """Pack each address's records in input order, with at most ``max_records`` per packet."""
    # Downcast the addresses, since NumPy sorts narrow integer types in linear time.
    addresses = addresses.astype(np.min_scalar_type(addresses.max(initial=0)))
    order = np.argsort(addresses, kind="stable")
    addresses = addresses[order].astype(np.int32)
    max_records = max_records or _PAGE_BYTES // records.itemsize
    is_packet_start = np.diff(addresses, prepend=-1) != 0
    is_packet_start[::max_records] = True
    starts = np.flatnonzero(is_packet_start)
    offsets = pa.array(np.r_[starts, len(records)] * records.itemsize, pa.int32())
    buffers = [
        None,
        offsets.buffers()[1],
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    content = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    zeros = starts * 0
    return {
        "address": addresses[starts],
        "kind": zeros,
        "page": zeros,
        "content": content,
    }
