"""Find licence texts, licence notices and bare licence names in documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, coalesce, col, lit, transform, when

from topicweir.llm.batches import text_udf
from topicweir.llm.corpus import get_unused_column_name, text_or_empty
from topicweir.llm.licenses.automata import TemplateAutomaton, tokenize_words

# Maps each phrase that names a licence family to the family's label.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_MATCH_SCHEMA = "struct<label: string, start: bigint, end: bigint, is_name: boolean>"


def load_builtin_templates() -> list[tuple[str, str]]:
    """Load (label, template) pairs for common licences. Each starts at a ``== label`` line."""
    files = sorted(
        (resources.files(__package__) / "templates").iterdir(), key=lambda x: x.name
    )
    sections = (
        part for file in files for part in file.read_text("utf-8").split("\n== ")[1:]
    )
    return [tuple(section.split("\n", 1)) for section in sections]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    names: Mapping[str, str] = LICENSE_NAMES,
) -> DataFrame:
    """Scan the full ``text`` for licences and add or replace ``n_words``, ``matches`` and ``score``.

    ``templates`` holds (label, template) pairs and defaults to the built-in ones. ``names`` maps
    phrases to labels. Each match has a ``label``, zero-based ``start`` and exclusive ``end`` word
    offsets, and ``is_name``. Matches are sorted by start and may overlap. ``score`` is 1 if a
    template matches (the text states the terms), 0.5 if only a name matches, and 0 otherwise.

    Null text is treated as empty, with no words or matches. Rows are processed independently, so
    duplicate rows, empty tables and other columns pass through. No shuffle is required.
    """
    templates = load_builtin_templates() if templates is None else templates
    rules = [
        (label, TemplateAutomaton(phrase), True) for phrase, label in names.items()
    ]
    rules += [
        (label, TemplateAutomaton(template), False) for label, template in templates
    ]
    result_col = get_unused_column_name(documents, "found")
    scan_udf = text_udf(
        partial(_scan_texts, rules=rules),
        f"n_words bigint, matches array<{_MATCH_SCHEMA}>",
    )
    matches = col(result_col)["matches"]
    scores = transform(
        matches, lambda match: when(match["is_name"], 0.5).otherwise(1.0)
    )
    output_cols = {
        "n_words": col(result_col)["n_words"],
        "matches": matches,
        "score": coalesce(array_max(scores), lit(0.0)),
    }
    return (
        documents.withColumn(result_col, scan_udf(text_or_empty()))
        .withColumns(output_cols)
        .drop(result_col)
    )


def _scan_texts(
    texts: pa.Array, rules: list[tuple[str, TemplateAutomaton, bool]]
) -> pa.Array:
    required_words = set().union(*(automaton.required for _, automaton, _ in rules))
    results = []
    for text in texts.cast(pa.binary()).to_pylist():
        words = tokenize_words(text)
        present_words, matches = required_words.intersection(words), set()
        for label, automaton, is_name in rules:
            if automaton.required <= present_words:
                # The dict keeps the last match for each start offset, which is the longest.
                longest = dict(automaton.matches(words))
                matches.update(
                    (start, end, label, is_name) for start, end in longest.items()
                )
        sorted_matches = [
            (label, start, end, is_name)
            for start, end, label, is_name in sorted(matches)
        ]
        results.append((len(words), sorted_matches))
    match_fields = {
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "is_name": pa.bool_(),
    }
    result_type = pa.struct(
        {"n_words": pa.int64(), "matches": pa.list_(pa.struct(match_fields))}
    )
    return pa.array(results, result_type)
