"""Test the utilities used by the corpus operators against plain Python equivalents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from panelcast.llm.support import parcels
from panelcast.llm.support.arrays import SpanHasher
from panelcast.llm.support.parcels import (
    PAYLOAD_SCHEMA,
    ShuffleRouter,
    unpack_payload_rows,
    pack_records,
    unpack_records,
)
from panelcast.llm.support.text import chunk_slices
from panelcast.llm.support.tiles import compare_in_tiles
from tests.helpers import collect_sorted_tuples

TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.text("ab é\t\n\x0b\x1c\xa0\0", max_size=12), min_size=2, max_size=8
)


@given(TEXT_LIST_STRATEGY, st.integers(1, 30))
def test_chunks_cover_every_row_exactly_once(texts, chunk_size):
    assert [
        text
        for chunk in chunk_slices(pa.array(texts, pa.string()), chunk_size)
        for text in texts[chunk]
    ] == texts


def test_span_hash_is_position_independent():
    first_hash, duplicate_hash, other_hash = SpanHasher(
        np.array([7, 8, 9, 7, 8], np.uint32)
    )(np.array([0, 3, 1]), np.array([2, 5, 3]))
    assert first_hash == duplicate_hash != other_hash


@given(
    st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.binary(max_size=4))),
    st.booleans(),
)
def test_pack_unpack_round_trip(rows, ascending):
    rows = sorted(rows) if ascending else rows
    schema = pa.schema({"number": pa.int64(), "string": pa.large_binary()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    assert (
        unpack_records(pack_records(table), pack_records(table)).to_pylist()
        == 2 * table.to_pylist()
    )


@pytest.mark.parametrize("fan_out", [4, 1024])
def test_routes_records_with_and_without_intermediate_shuffle(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    router = ShuffleRouter(50)

    def pack_batches(batches):
        for batch in batches:
            payloads = router.send(
                pa.table(batch), batch["id"].to_numpy() % 50 * 10**12
            )
            assert payloads.num_rows <= fan_out
            yield payloads

    def unpack_group(payloads):
        ids = unpack_payload_rows(payloads)["id"]
        return pa.table(
            {"address": pa.repeat(payloads["address"][0], len(ids)), "id": ids}
        )

    routed_df = router.deliver(
        spark.range(0, 2000, 1, 3).mapInArrow(pack_batches, PAYLOAD_SCHEMA)
    )
    unpacked_df = routed_df.groupBy("address").applyInArrow(
        unpack_group, "address long, id long"
    )
    assert collect_sorted_tuples(unpacked_df) == sorted(
        (n % 50 * 10**12, n) for n in range(2000)
    )
