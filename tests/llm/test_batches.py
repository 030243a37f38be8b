from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import EDGE_CASE_TEXTS, tokenize_lowercase
from topicweir.llm.batches import (
    slice_by_size,
    from_string_buffers,
    normalize_texts,
    get_string_buffers,
    rebatch_by_key,
)


def test_slices_cover_all_items_and_isolate_oversized_items():
    slices = slice_by_size(np.array([0, 4, 6, 25, 0, 10, 1]), 10)
    assert [(s.start, s.stop) for s in slices] == [(0, 3), (3, 4), (4, 6), (6, 7)]
    assert not list(slice_by_size(np.array([]), 10))


def test_string_buffers_round_trip_for_sliced_array():
    strings = pa.array(["skipped", "é", "", "end"])[1:]
    assert from_string_buffers(*get_string_buffers(strings)).to_pylist() == [
        "é".encode(),
        b"",
        b"end",
    ]


def test_normalization_only_affects_ascii_whitespace_and_case():
    texts = EDGE_CASE_TEXTS[1:]
    assert normalize_texts(pa.array(texts)).to_pylist() == [
        " ".join(tokenize_lowercase(x)) for x in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_rebatch_keeps_groups_intact_for_any_batch_size(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    key_batches = [table["key"].to_pylist() for table in rebatch_by_key(batches, "key")]
    assert sum(key_batches, []) == keys
    assert all(key_batches) and sum(len(set(batch)) for batch in key_batches) == len(
        set(keys)
    )
