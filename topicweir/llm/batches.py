"""Work on Arrow batches inside tasks, a bounded amount at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Working arrays take many times the size of the text that they are made from, and should fit
# in the processor's cache.
SLICE_BYTES = 256 << 10


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive ranges whose sizes add up to at most ``limit``. A larger item stands alone."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        reach = ends[start] - sizes[start] + limit
        stop = max(start + 1, int(np.searchsorted(ends, reach, side="right")))
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Ranges of whole texts with about ``limit`` bytes each."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def text_udf(
    function: Callable[[pa.Array], pa.Array], result: str
) -> Callable[..., Column]:
    """A column function that hands ``function`` whole non-null texts, a slice at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[cut]) for cut in iter_text_slices(texts)]
        )

    return arrow_udf(apply, result)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of non-null strings, uncopied, and the offsets at which they start and end."""
    _, offsets, data = (wide := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, wide.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_string_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The byte strings that ``offsets`` cut ``data`` into, uncopied."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive items of the given sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def build_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive ``values`` as lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before them. The first one does."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Each text as its words, with A-Z in lower case, joined by single spaces."""
    lowered = pc.ascii_lower(texts.cast(pa.string()))
    return pc.binary_join(
        pc.ascii_split_whitespace(pc.ascii_trim_whitespace(lowered)), " "
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut batches that are sorted by ``key`` anew, so that no key's rows are in two tables."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_start = int(np.searchsorted(keys, keys[-1]))
        if last_start or (held and held[0][key][0].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch[:last_start]])
            held = []
        held.append(batch[last_start:])
    if held:
        yield pa.Table.from_batches(held)
