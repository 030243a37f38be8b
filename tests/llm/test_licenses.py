"""Tests for license detection. All copyright holders and notices are synthetic."""

from __future__ import annotations

import itertools
import re

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    tokenize_lowercase,
    with_conflicting_columns,
)
from topicweir.llm.corpus import read_table
from topicweir.llm.jobs import license_labels
from topicweir.llm.licenses.automata import TemplateAutomaton, tokenize_words
from topicweir.llm.licenses.scan import (
    LICENSE_NAMES,
    load_builtin_templates,
    scan_licenses,
)


def matches_template(template: str, text: str) -> bool:
    return any(TemplateAutomaton(template).matches(tokenize_words(text.encode())))


def render_template(template: str) -> str:
    """Drop optional sections and fill each variable with its first alternative or a placeholder."""
    required_text = re.sub(
        r"<<beginOptional>>.*?<<endOptional>>", " ", template, flags=re.DOTALL
    )
    wildcards_filled = re.sub(r'<<var;[^>]*match="\.\{[^>]*>>', " Foo ", required_text)
    return re.sub(r'<<var;[^>]*match="([^|"]*)[^>]*>>', r" \1 ", wildcards_filled)


def test_finds_all_license_name_occurrences(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    rows = license_labels(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(
        row.labels != row.base_labels for row in rows
    )
    for row in rows:
        words = tokenize_lowercase(
            texts[row.doc_id], r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
        )
        labels_by_position = {
            position: label
            for phrase, label in (
                (name.split(), label) for name, label in LICENSE_NAMES.items()
            )
            for position in range(len(words))
            if words[position : position + len(phrase)] == phrase
        }
        bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_position),
            *bounds,
            ",".join(sorted({*labels_by_position.values()})),
        )
        assert {*labels_by_position.values()} <= {*row.labels.split(",")}


@pytest.mark.parametrize(
    "template", [pytest.param(x, id=name) for name, x in load_builtin_templates()]
)
def test_template_match_requires_only_mandatory_text(template):
    text = render_template(template)
    assert matches_template(
        template, f"Before.\n/* {text.upper().replace(' ', ' * ')} */ After."
    )
    longest_word = max(sorted(TemplateAutomaton(template).required), key=len).decode()
    assert not matches_template(
        template, f"{re.sub(f'(?i){longest_word}', 'other', text)} {longest_word}"
    )


def test_automaton_matches_equivalent_regex():
    automaton = TemplateAutomaton(
        "a <<beginOptional>>b <<beginOptional>>c<<endOptional>> b<<endOptional>> c"
        '<<var;name="gap";match=".{1,3}">> <<var;name="end";match="a a|b|">> c'
    )
    regex = re.compile("a(bc?b)?c.{1,2}(aa|b|)c")
    for text in map("".join, itertools.product("abc", repeat=8)):
        spans = itertools.combinations(range(len(text), -1, -1), 2)
        earliest_start_by_end = {
            end: start for end, start in spans if regex.fullmatch(text, start, end)
        }
        matches = automaton.matches([letter.encode() for letter in text])
        assert {end: start for start, end in matches} == earliest_start_by_end


@pytest.mark.parametrize(
    "template",
    ["", "a <<beginOptional>> b", "a <<endOptional>>", 'a <<var;match="(x)+">>'],
)
def test_rejects_invalid_template_markup(template):
    with pytest.raises(ValueError):
        TemplateAutomaton(template)


def test_scan_handles_edge_cases_and_matches_at_end_of_long_text(spark):
    expected = {
        **dict.fromkeys(EDGE_CASE_TEXTS, (0.0, [])),
        "CC-BY cc_by, émit license": (
            0.5,
            [("cc-by", 0, 2, True), ("cc-by", 2, 4, True)],
        ),
        "x " * 600_000
        + "Released under MIT licence": (1.0, [("mit", 600_000, 600_004, False)]),
    }
    docs = documents(spark, [(None, text) for text in [*expected, *expected]])
    rows = scan_licenses(with_conflicting_columns(docs)).collect()
    assert len(rows) == 2 * len(expected) and preserves_conflicting_columns(
        rows, "score"
    )
    assert all((row.score, row.matches) == expected[row.text] for row in rows)
    assert not scan_licenses(documents(spark, [])).collect()
