"""Detect and redact PII using rules and context patterns bootstrapped from the rule matches."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    inline_outer,
    isnull,
    sha2,
    struct,
    unhex,
)

from topicweir.llm.batches import iter_text_slices, text_udf
from topicweir.llm.corpus import get_unused_column_name, text_or_empty
from topicweir.llm.privacy.bootstrap import Bootstrapping
from topicweir.llm.privacy.mentions import MENTION_FIELDS, find_mentions
from topicweir.llm.privacy.rules import RULE_KINDS, Span, find_rule_spans
from topicweir.operators.joins import LookupTable
from topicweir.storage import ScratchSpace

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"


def find_personal_data(
    documents: DataFrame, settings: Bootstrapping = Bootstrapping()
) -> DataFrame:
    """Add or replace ``spans``, each with ``kind``, ``start``, ``end`` and ``by_rule``.

    Rule-based spans are email addresses, IP addresses, card numbers and phone numbers. The rest
    are secrets and identifiers of any format that match a context pattern learned from all the
    documents. Offsets are in code points, with the end exclusive. Spans are sorted by kind, in the
    order above, and then by start.

    The full text is searched, and null text has no spans. Only ``text`` is read, so duplicate rows
    get identical spans and other columns may hold anything. Empty input gives empty output.
    """
    annotated_df, learned_col = _with_learnt_spans(documents, settings)
    spans = arrow_udf(_list_spans, _SPANS_SCHEMA)(text_or_empty(), learned_col)
    return annotated_df.withColumn("spans", spans).drop(learned_col)


def redact_personal_data(
    documents: DataFrame, settings: Bootstrapping = Bootstrapping()
) -> DataFrame:
    """Replace each :func:`find_personal_data` span in ``text`` with a placeholder like ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """
    annotated_df, learned_col = _with_learnt_spans(documents, settings)
    redacted = arrow_udf(_redact_texts, "string")(text_or_empty(), learned_col)
    return annotated_df.withColumn("text", coalesce(redacted, "text")).drop(learned_col)


def learn_patterns(
    documents: DataFrame, settings: Bootstrapping = Bootstrapping()
) -> DataFrame:
    """Return each ``pattern`` learned from the documents, with its ``kind`` and ``confidence``."""
    with ScratchSpace(documents.sparkSession) as scratch:
        return settings.learn(
            scratch.table(_extract_document_mentions(documents)), scratch
        ).table


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _extract_document_mentions(documents: DataFrame) -> DataFrame:
    mentions = text_udf(_list_mentions, f"array<struct<{MENTION_FIELDS}>>")("text")
    # Duplicate texts have the same digest, so they share the same spans.
    texts = documents.select(text_or_empty()).filter(col("text").rlike("[0-9@]"))
    return texts.select(_text_digest().alias("digest"), mentions.alias("found")).select(
        "digest", inline_outer("found")
    )


def _with_learnt_spans(
    documents: DataFrame, settings: Bootstrapping
) -> tuple[DataFrame, str]:
    """Add a column of the spans that no rule matches, and return the DataFrame and column name.

    These spans are rare, so they can usually be broadcast to avoid shuffling the texts.
    """
    digest_col = get_unused_column_name(documents, "digest")
    learned_col = get_unused_column_name(documents, "learnt")
    with ScratchSpace(documents.sparkSession) as scratch:
        mentions = scratch.table(_extract_document_mentions(documents))
        patterns = settings.learn(mentions, scratch)
        candidates = mentions.filter(isnull("seed_kind")).withColumn(
            "pattern", explode("patterns")
        )
        pattern_matches = (
            patterns.join(candidates)
            .groupBy("digest", "start", "end")
            .agg(F.max(struct("confidence", "kind"))["kind"].alias("kind"))
        )
        non_rule_seeds = mentions.filter(~col("seed_kind").isin(*RULE_KINDS))
        spans = (
            pattern_matches.union(
                non_rule_seeds.select("digest", "start", "end", "seed_kind")
            )
            .groupBy("digest")
            .agg(collect_set(struct("kind", "start", "end")))
        )
        span_lookup = LookupTable(spans.toDF(digest_col, learned_col), [digest_col])
    return (
        span_lookup.join(documents.withColumn(digest_col, _text_digest()), "left").drop(
            digest_col
        ),
        learned_col,
    )


def _list_mentions(texts: pa.Array) -> pa.Array:
    fields = {"start": pa.int32(), "end": pa.int32(), "seed_kind": pa.string()}
    fields |= {"instance": pa.binary(), "patterns": pa.list_(pa.string())}
    mentions_per_text = [list(find_mentions(text)) for text in texts.to_pylist()]
    return pa.array(mentions_per_text, pa.list_(pa.struct(fields)))


def _iter_texts_with_spans(
    texts: pa.Array, learnt: pa.Array
) -> Iterable[tuple[str, list[Span]]]:
    for text_slice in iter_text_slices(texts):
        for text, spans in zip(
            texts[text_slice].to_pylist(), learnt[text_slice].to_pylist()
        ):
            yield text, [tuple(span.values()) for span in spans or ()]


def _list_spans(texts: pa.Array, learnt: pa.Array) -> pa.Array:
    def sort_key(span: tuple) -> tuple:
        return (*RULE_KINDS, span[0]).index(span[0]), span

    spans_per_text = []
    for text, learned_spans in _iter_texts_with_spans(texts, learnt):
        spans = [(*span, True) for span in find_rule_spans(text)] + [
            (*span, False) for span in learned_spans
        ]
        spans_per_text.append(sorted(spans, key=sort_key))
    fields = {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_rule": pa.bool_(),
    }
    return pa.array(spans_per_text, pa.list_(pa.struct(fields)))


def _redact_texts(texts: pa.Array, learnt: pa.Array) -> pa.Array:
    """Return the redacted texts, with null where there is nothing to redact."""
    redacted_texts = []
    for text, learned_spans in _iter_texts_with_spans(texts, learnt):
        redacted = None
        spans = find_rule_spans(text) + learned_spans
        # Redaction can expose an adjacent identifier from a longer match that failed validation.
        while spans:
            text = redacted = _replace_spans(text, spans)
            spans = find_rule_spans(text)
        redacted_texts.append(redacted)
    return pa.array(redacted_texts, pa.string())


def _replace_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
