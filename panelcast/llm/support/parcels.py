"""Compressed shuffles for records that are too small and numerous to shuffle as individual rows.

A Spark row costs tens of bytes and about a microsecond per shuffle, which is too expensive for one record per word
of a corpus. Instead, each task packs its records for one address (the shuffle key) into a compressed binary payload.
"""

from __future__ import annotations

import marshal
import math
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from panelcast.llm.support.arrays import mix_hash, run_bounds
from panelcast.llm.support.text import to_flat_bytes, from_flat_bytes

PAYLOAD_SCHEMA = "address long, parcel binary"

# Maximum number of payloads per batch of records. Any more and they would be too small to compress well.
FAN_OUT = 1024

_DESTINATION_COLUMN = "_destination"


class ShuffleRouter:
    """Route records to about `n_addresses` addresses: tasks pack payloads with `send`, and `deliver` routes them.

    Up to `FAN_OUT` addresses need a single shuffle. Each additional factor of `FAN_OUT` adds a relay shuffle that
    repacks the records, so payloads stay large regardless of corpus size.
    """

    def __init__(self, n_addresses: int):
        n_hops = max(1, math.ceil(math.log(n_addresses, FAN_OUT)))
        self.n_addresses = n_addresses
        self._n_relays = n_hops - 1
        self._fan_out = math.ceil(n_addresses ** (1 / n_hops))

    def address_of(self, hashes: np.ndarray) -> np.ndarray:
        """Range-partition uniformly distributed unsigned hashes into addresses, preserving sort order."""
        return ((hashes >> 32) * np.uint64(self.n_addresses) >> 32).astype(np.int64)

    def send(self, records: pa.Table, addresses: np.ndarray) -> pa.RecordBatch:
        """Pack records into `PAYLOAD_SCHEMA` rows that route each record to its address."""
        if not self._n_relays:
            return _pack_by_address(records, addresses)
        return self._forward(
            0,
            zlib.crc32(addresses.tobytes()),
            records.append_column(_DESTINATION_COLUMN, [addresses]),
        )

    def deliver(self, payloads: DataFrame) -> DataFrame:
        """Apply any relay shuffles and return payloads keyed by final address, ready to be grouped by `address`."""
        for hop in range(1, self._n_relays + 1):
            payloads = self._relayed(payloads, hop)
        return payloads

    def _relayed(self, payloads: DataFrame, hop: int) -> DataFrame:
        def repack(rows: pa.Table) -> pa.Table:
            return pa.table(
                self._forward(
                    hop, rows["address"][0].as_py(), unpack_payload_rows(rows)
                )
            )

        return payloads.groupBy("address").applyInArrow(repack, PAYLOAD_SCHEMA)

    def _forward(self, hop: int, relay_id: int, records: pa.Table) -> pa.RecordBatch:
        """Pack records for the next hop, replacing one more digit of the relay ID with one of the destination hash."""
        destinations = records[_DESTINATION_COLUMN].to_numpy()
        if hop == self._n_relays:
            return _pack_by_address(
                records.drop_columns(_DESTINATION_COLUMN), destinations
            )
        modulus = self._fan_out ** (hop + 1)
        relay_id = relay_id % self._fan_out ** (self._n_relays + 1)
        return _pack_by_address(
            records,
            relay_id
            - relay_id % modulus
            + (mix_hash(destinations) % modulus).astype(np.int64),
        )


def pack_records(records: pa.Table) -> bytes:
    """Serialize and compress a table of numeric and binary columns. The table must not contain nulls."""
    return _pack_slices(records, [0, records.num_rows])[0]


def unpack_records(*payloads: bytes) -> pa.Table:
    """Deserialize one or more payloads with the same schema into a single table."""
    decompress = zstandard.ZstdDecompressor().decompress
    columns = {}
    for chunks in zip(*map(marshal.loads, payloads)):
        name, dtype, _, _, strings = chunks[0]
        numbers = np.concatenate(
            [
                _from_byte_planes(decompress(planes), dtype, is_delta)
                for _, _, is_delta, planes, _ in chunks
            ]
        )
        columns[name] = (
            from_flat_bytes(b"".join(decompress(chunk[4]) for chunk in chunks), numbers)
            if strings
            else numbers
        )
    return pa.table(columns)


def unpack_payload_rows(rows: pa.Table) -> pa.Table:
    """Deserialize the records in one or more `PAYLOAD_SCHEMA` rows. Payload order is not guaranteed."""
    return unpack_records(*rows["parcel"].to_pylist())


def _pack_by_address(records: pa.Table, addresses: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(addresses, kind="stable")
    addresses = addresses[order]
    bounds = run_bounds(addresses)
    payloads = pa.array(_pack_slices(records.take(order), bounds.tolist()), pa.binary())
    return pa.record_batch({"address": addresses[bounds[:-1]], "parcel": payloads})


def _pack_slices(records: pa.Table, bounds: list[int]) -> list[bytes]:
    """Pack each slice: numbers as byte planes (delta-encoded if sorted integers), strings as lengths and data."""
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [[] for _ in bounds[1:]]
    for name, column in zip(records.column_names, records.columns):
        data, offsets = (
            to_flat_bytes(column.combine_chunks())
            if pa.types.is_large_binary(column.type)
            else (None, None)
        )
        numbers = (
            column.to_numpy() if data is None else np.diff(offsets).astype(np.int32)
        )
        for payload, (start, end) in zip(payloads, pairwise(bounds)):
            is_delta, planes = _to_byte_planes(numbers[start:end])
            strings = (
                None if data is None else compress(data[offsets[start] : offsets[end]])
            )
            payload.append(
                (name, numbers.dtype.str, is_delta, compress(planes), strings)
            )
    return [marshal.dumps(payload) for payload in payloads]


def _to_byte_planes(numbers: np.ndarray) -> tuple[bool, bytes]:
    is_delta = numbers.dtype.kind in "iu" and bool((numbers[1:] >= numbers[:-1]).all())
    encoded = numbers.copy()
    if is_delta:
        encoded[1:] -= numbers[:-1]
    return (
        is_delta,
        encoded.view(np.uint8).reshape(-1, numbers.itemsize).T.copy().tobytes(),
    )


def _from_byte_planes(planes: bytes, dtype: str, is_delta: bool) -> np.ndarray:
    numbers = (
        np.frombuffer(planes, np.uint8)
        .reshape(np.dtype(dtype).itemsize, -1)
        .T.flatten()
        .view(dtype)
    )
    return numbers.cumsum(dtype=dtype) if is_delta else numbers
