"""Count tables keyed by 64-bit hash that are too large to broadcast, with bulk lookups of millions of keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.support.arrays import run_bounds
from panelcast.llm.support.parcels import (
    PAYLOAD_SCHEMA,
    ShuffleRouter,
    unpack_payload_rows,
    unpack_records,
)


@dataclass(frozen=True)
class BlockStore:
    """Materialised `PAYLOAD_SCHEMA` rows, one per address, and the shuffle router for those addresses."""

    rows: DataFrame
    route: ShuffleRouter

    def look_up(
        self, extract_keys: Callable[[dict], np.ndarray], table: BlockStore
    ) -> DataFrame:
        """Look up the keys that `extract_keys` returns for each row in `table`, and route the results back to that row.

        Each payload in `table` holds the records for its hash range, sorted by `key`. A result contains the record's
        non-key columns and the `position` of its key in the request. Keys missing from the table produce no result.
        """
        request_router = table.route
        response_router = self.route

        def build_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx in range(batch.num_rows):
                    (row,) = batch[row_idx : row_idx + 1].to_pylist()
                    keys = extract_keys(row)
                    sender = np.full(len(keys), row["address"])
                    position = np.arange(len(keys), dtype=np.int32)
                    request = pa.table(
                        {"key": keys, "sender": sender, "position": position}
                    )
                    yield request_router.send(request, request_router.address_of(keys))

        def handle_requests(requests: pa.Table, stored: pa.Table) -> pa.Table:
            if not (requests.num_rows and stored.num_rows):
                return requests[:0]
            requests = unpack_payload_rows(requests)
            stored = unpack_payload_rows(stored)
            requested_keys = requests["key"].to_numpy()
            stored_keys = stored["key"].to_numpy()
            stored_idx = np.searchsorted(stored_keys, requested_keys)
            matched_idx = np.flatnonzero(
                stored_keys.take(stored_idx, mode="clip") == requested_keys
            )
            results = stored.drop_columns("key").take(stored_idx[matched_idx])
            results = results.append_column(
                "position", requests["position"].take(matched_idx)
            )
            return pa.table(
                response_router.send(
                    results, requests["sender"].to_numpy()[matched_idx]
                )
            )

        requests = request_router.deliver(
            self.rows.mapInArrow(build_requests, PAYLOAD_SCHEMA)
        ).groupBy("address")
        return response_router.deliver(
            requests.cogroup(table.rows.groupBy("address")).applyInArrow(
                handle_requests, PAYLOAD_SCHEMA
            )
        )

    def meet(
        self,
        payloads: DataFrame,
        func: Callable[[dict, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with `payloads` by address and apply `func` to each row and its payloads, which may be empty."""
        return (
            self.rows.groupBy("address")
            .cogroup(payloads.groupBy("address"))
            .applyInArrow(
                lambda rows, payload_rows: func(rows.to_pylist()[0], payload_rows),
                schema,
            )
        )


def align_lookup_results(
    payloads: pa.Table, n_keys: int, columns: Iterable[str]
) -> dict[str, np.ndarray]:
    """Return lookup results in the order of the requested keys, with 0 for keys that were not found."""
    values = {name: np.zeros(n_keys, np.int64) for name in columns}
    for results in map(unpack_records, payloads["parcel"].to_pylist()):
        positions = results["position"].to_numpy()
        for name, column in values.items():
            column[positions] = results[name].to_numpy()
    return values


def sum_by_key(*tables: pa.Table, carry: tuple[str, ...] = ()) -> pa.Table:
    """Sum columns by `key` and return one record per key, in ascending order.

    Missing columns count as 0. Columns in `carry` are not summed and take their value from one record of the group.
    """
    records = pa.concat_tables(tables, promote_options="default")
    keys = records["key"].to_numpy()
    order = np.argsort(keys)
    group_starts = run_bounds(keys[order])[:-1]

    def aggregate_column(name: str) -> np.ndarray:
        values = records[name].fill_null(0).to_numpy()
        return (
            values[order[group_starts]]
            if name in ("key", *carry)
            else np.add.reduceat(values[order], group_starts)
        )

    return pa.table({name: aggregate_column(name) for name in records.column_names})
