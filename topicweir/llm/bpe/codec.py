"""Encode a DataFrame's text column to token ids and decode them back, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from topicweir.llm.batches import (
    SLICE_BYTES,
    slice_by_size,
    from_string_buffers,
    sizes_to_offsets,
    get_string_buffers,
    iter_text_slices,
)
from topicweir.llm.bpe.trie import TrieEncoder
from topicweir.llm.bpe.vocabulary import Vocabulary
from topicweir.llm.bpe.words import WordSplitter
from topicweir.llm.corpus import get_unused_column_name, text_or_empty

# Bytes of text whose words are encoded together. Larger chunks deduplicate better but use more
# memory.
_SHARED_BYTES = 8 << 20

# Bytes of words per trie. Words are sorted first, so few prefixes are duplicated across tries.
_TRIE_BYTES = 256 << 10


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``token_ids`` with the full encoding of ``text``, matching ``tokenizers``.

    Special tokens are never inserted, but any that appear in the text are mapped to their ids.
    Null and empty texts produce no tokens. Runtime is linear in text length, even for one long
    word. Rows are encoded independently, so duplicate rows, empty DataFrames and other columns
    are preserved.
    """
    encode = _make_codec_udf(documents, vocabulary, Codec.encode, "array<int>")
    return documents.withColumn("token_ids", encode(text_or_empty()))


def decode_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` with the text of ``token_ids``, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string. Invalid UTF-8,
    such as from a sequence truncated mid-character, is replaced with U+FFFD.
    """
    decode = _make_codec_udf(documents, vocabulary, Codec.decode, "binary")
    return documents.withColumn(
        "decoded", _decode_utf8(decode(col("token_ids").cast("array<int>")))
    )


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_tokens`, using one Python worker, not two."""

    def encode_and_decode(codec: Codec, texts: pa.Array) -> Iterator[pa.Array]:
        for ids in codec.encode(texts):
            decoded = pa.concat_arrays(list(codec.decode(ids)))
            yield pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    tmp_col = get_unused_column_name(documents, "coded")
    schema = "token_ids array<int>, decoded binary"
    result = _make_codec_udf(documents, vocabulary, encode_and_decode, schema)(
        text_or_empty()
    )
    output_cols = {
        "token_ids": col(tmp_col)["token_ids"],
        "decoded": _decode_utf8(col(tmp_col)["decoded"]),
    }
    return documents.withColumn(tmp_col, result).withColumns(output_cols).drop(tmp_col)


class Codec:
    """Per-task encoder and decoder for Arrow batches. Yields results one row slice at a time."""

    def __init__(self, vocabulary: Vocabulary):
        self._splitter = WordSplitter(vocabulary.specials)
        self._encoder = TrieEncoder(vocabulary)
        self._spellings = pa.array([*vocabulary.tokens, b""], pa.large_binary())
        self._specials = pa.array(list(vocabulary.specials), pa.large_binary())
        special_ids = [[token_id] for token_id in vocabulary.specials.values()]
        self._special_ids = pa.array(special_ids, pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        for row_slice in iter_text_slices(texts, _SHARED_BYTES):
            chunk = texts[row_slice]
            yield from self._encode_words(
                [self._splitter.split(chunk[s]) for s in iter_text_slices(chunk)]
            )

    def decode(self, token_ids: pa.ListArray) -> Iterator[pa.BinaryArray]:
        unk_id = len(self._spellings) - 1
        sizes = token_ids.value_lengths().fill_null(0).to_numpy()
        for row_slice in slice_by_size(sizes, SLICE_BYTES):
            ids = (
                token_ids[row_slice]
                .flatten()
                .fill_null(unk_id)
                .to_numpy()
                .view(np.uint32)
            )
            data, offsets = get_string_buffers(
                self._spellings.take(np.minimum(ids, unk_id))
            )
            yield from_string_buffers(
                data, offsets[sizes_to_offsets(sizes[row_slice])]
            ).cast(pa.binary())

    def _encode_words(self, chunks: list[pa.ListArray]) -> Iterator[pa.ListArray]:
        """Encode each distinct word across ``chunks`` once, then reassemble each chunk's rows."""
        words = pa.concat_arrays(
            [chunk.flatten() for chunk in chunks]
        ).dictionary_encode()
        sort_order = pc.sort_indices(words.dictionary).to_numpy()
        distinct = words.dictionary.take(sort_order)
        encoded = [
            self._encoder.encode(distinct[s])
            for s in iter_text_slices(distinct, _TRIE_BYTES)
        ]
        token_lookup = pa.concat_arrays([*encoded, self._special_ids])

        indices = np.empty(len(sort_order), np.int32)
        indices[sort_order] = np.arange(len(sort_order))
        special_indices = pc.index_in(words.dictionary, self._specials)
        indices = pc.coalesce(pc.add(special_indices, len(sort_order)), indices).take(
            words.indices
        )
        for chunk, start in zip(
            chunks, sizes_to_offsets([len(chunk.values) for chunk in chunks])
        ):
            tokens = token_lookup.take(indices[start : start + len(chunk.values)])
            yield pa.ListArray.from_arrays(
                tokens.offsets.take(chunk.offsets), tokens.values
            )


def _make_codec_udf(
    df: DataFrame,
    vocabulary: Vocabulary,
    process_batch: Callable[[Codec, pa.Array], Iterator[pa.Array]],
    return_type: str,
) -> Callable[..., Column]:
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = None
        for batch in batches:
            codec = codec or Codec(Vocabulary(**broadcast_vocab.value))
            yield from process_batch(codec, batch)

    # Mark as nondeterministic so that Spark does not re-evaluate it for each downstream UDF.
    return arrow_udf(apply, return_type).asNondeterministic()


def _decode_utf8(raw_bytes: Column) -> Column:
    return make_valid_utf8(raw_bytes.cast("string"))
