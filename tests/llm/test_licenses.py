import random
import re

import pytest

from rxcadence.llm.license_notices import PHRASES, TEMPLATES
from rxcadence.llm.licenses import LicenseCatalog, scan_licenses
from rxcadence.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_df_with_ids,
    prose,
    with_conflicting_columns,
)


def phrase_findings(text: str | None, phrases=PHRASES) -> tuple:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    matches = [
        (start, label)
        for label, phrase in phrases
        for phrase_words in [phrase.encode().split()]
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(words), len(matches), *start_bounds, ",".join(labels)


def run_license_scan(spark, texts, **catalog_kwargs) -> list:
    return sorted(
        scan_licenses(
            make_documents_df(spark, texts), LicenseCatalog(**catalog_kwargs)
        ).collect()
    )


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_match_brute_force(seed):
    rng = random.Random(seed)
    sequences = [rng.choices(range(3), k=rng.randint(0, 12)) for _ in range(4)]
    text = rng.choices(range(4), k=60)
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), start=1):
        match_lengths = {
            (sequence_id, stop): size
            for sequence_id, sequence in enumerate(sequences)
            for stop in range(len(sequence) + 1)
            for size in range(1, min(stop, end) + 1)
            if sequence[stop - size : stop] == text[end - size : end]
        }
        assert length == max(match_lengths.values(), default=0)
        assert automaton.places_of_suffixes(state, length, 1) == match_lengths


def test_finds_phrases_at_exact_word_offsets(spark):
    rng = random.Random(3)
    parts = "Under the|MIT_license|Apache License,|version|2.0|CC|BY-NC|é|2".split("|")
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by",
        "nc",
        "écc by nc",
        f"{prose(30_000, rng)} cc by nc",
    ]
    for text, row in zip(texts, run_license_scan(spark, texts), strict=True):
        assert row[1:6] == phrase_findings(text)
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_counts_every_occurrence_of_short_and_overlapping_phrases(spark):
    phrases = (("one", "x"), ("two", "x x"), ("again", "x x"))
    texts = ["x x x y x", "y"]
    rows = run_license_scan(spark, texts, phrases=phrases, templates=())
    assert [row[1:6] for row in rows] == [
        phrase_findings(text, phrases) for text in texts
    ]


def test_distinguishes_similar_license_templates(spark):
    rows = run_license_scan(
        spark, [f"Intro. {text.upper()} Outro." for _, text in TEMPLATES]
    )
    assert [(row.labels, row.score) for row in rows] == [
        (label, 1) for label, _ in TEMPLATES
    ]


def test_matches_are_chained_across_small_edits_only(spark):
    words = [f"w{i}" for i in range(20)]
    edited = ["intro", *words[:6], "other", "words", *words[7:14], *words[15:], "outro"]
    large_gap = [*words[:10], *["filler"] * 13, *words[10:]]
    swapped = [*words[10:], *words[:10]]
    texts = [" ".join(text) for text in (edited, large_gap, swapped)]
    rows = run_license_scan(spark, texts, templates=[("house", " ".join(words))])
    assert [(row.labels, row.score) for row in rows] == [
        ("house", 0.9),
        ("", 0.5),
        ("", 0.5),
    ]
    assert rows[0].notices == [("house", 1, 20, 0.9)]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    df = make_documents_df_with_ids(
        spark, [(None, None), (1, "CC BY-NC"), (1, "CC BY-NC")]
    )
    actual = scan_licenses(
        with_conflicting_columns(df, "labels", "findings", "score")
    ).collect()
    expected_duplicates = [
        (1, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc", 1.0, [("cc-by-nc", 0, 2, 1.0)])
    ] * 2
    assert actual == [(None, 0, 0, None, None, "", "", 0.0, []), *expected_duplicates]
    assert run_license_scan(spark, []) == []
