import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from rxcadence.sources.tables import read_table, create_small_df
from rxcadence.sources.workspace import materialize, get_shared_folder
from tests.llm import test_jaccard_join, test_repeated_passages
from tests.llm.corpora import junk, prose, with_conflicting_columns
from tests.llm.test_byte_bpe import load_reference_encoding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, JUNK = 120, 40


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write synthetic prose with two duplicates and a shared passage, then low-quality text."""
    rng = random.Random(18)
    folder = tmp_path_factory.mktemp("corpus")
    texts = [prose(rng.randint(150, 300), rng) for _ in range(CLEAN)]
    texts[10], texts[11] = texts[0], f"{texts[1]} One more."
    texts[12] = f"{texts[12]} {texts[2][:400]}"
    texts += [junk(rng.randint(150, 300), rng) for _ in range(JUNK)]
    rows = [
        (i, t, ("en", "de")[i % 2], f"src{i % 3 * 8}", len(t))
        for i, t in enumerate(texts)
    ]
    labels = [(i, int(i < CLEAN)) for i in range(len(texts))]
    create_small_df(spark, rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    create_small_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, corpus_dir) -> dict[str, list]:
    docs = read_table(spark, corpus_dir, "documents")
    results = {}
    for name, stage in STAGES:
        assert docs.dtypes == read_table(spark, corpus_dir, "documents").dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        results[name] = sorted(docs.collect())
    return results


def test_filters_out_only_low_quality_documents(outputs):
    assert [row.doc_id for row in outputs["quality_classifier"]] == list(range(CLEAN))


def test_keeps_one_document_per_duplicate_group(outputs):
    before = outputs["quality_classifier"]
    components = test_jaccard_join.brute_force_jaccard_join(
        [row.text for row in before]
    )
    assert outputs["jaccard_join"] == [
        before[i] for i, _, root, _ in components if i == root
    ]
    assert len(outputs["jaccard_join"]) == CLEAN - 2


def test_removes_repeated_passage_from_later_document(outputs):
    before = outputs["jaccard_join"]
    after = outputs["suffix_array_dedup"]
    expected = test_repeated_passages.brute_force_deduplicate_passages(
        [row.text for row in before]
    )
    assert [row.text.encode() for row in after] == [deduped for _, deduped in expected]
    assert [row.doc_id for row in after if row not in before] == [12]
    assert all(row.n_chars == len(row.text) for row in after)


def test_mixing_downsamples_and_upsamples_documents(outputs):
    sample_counts = Counter(outputs["source_mixing"])
    assert set(sample_counts) <= set(outputs["suffix_array_dedup"])
    assert {sample_counts[row] for row in outputs["suffix_array_dedup"]} == {0, 1, 2}


def test_run_encodes_all_samples_and_cleans_up_intermediate_data(
    spark, corpus_dir, outputs
):
    scratch_dir = Path(get_shared_folder(spark))
    reference = load_reference_encoding()
    before = set(scratch_dir.glob("scratch-*"))
    rows = sorted(corpus_pipeline.run(spark, corpus_dir).collect())
    assert len(set(scratch_dir.glob("scratch-*")) - before) == 1
    assert rows == outputs["byte_bpe"]
    assert [(row.doc_id, row.token_ids) for row in rows] == [
        (row.doc_id, reference.encode_ordinary(row.text))
        for row in outputs["source_mixing"]
    ]


def test_run_with_output_folder_saves_and_reports_every_stage(
    spark, corpus_dir, outputs, tmp_path
):
    tokens_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    assert sorted(tokens_df.collect()) == outputs["byte_bpe"]
    report_df = read_table(spark, str(tmp_path), "report").filter("step > 0")
    row_counts = dict(report_df.groupBy("stage").sum("n_rows").collect())
    assert row_counts == {name: len(rows) for name, rows in outputs.items()}


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_handles_empty_input(spark, corpus_dir, name, stage):
    assert stage(spark, create_small_df(spark, [], SCHEMA), corpus_dir).isEmpty()


@pytest.mark.parametrize(
    "name, kept_ids",
    [
        ("quality_classifier", [None, 900, 901, 902, 902, 903]),
        ("jaccard_join", [None, 900, 901, 902, 902]),
        ("suffix_array_dedup", [None, 900, 901, 902, 902]),
        ("source_mixing", [902, 902, 903, 903]),
        ("byte_bpe", [None, 900, 901, 902, 902, 903]),
    ],
)
def test_stage_handles_unlabelled_edge_cases_and_extra_columns(
    spark, corpus_dir, as_if_large, name, kept_ids
):
    long_text = prose(20_000, random.Random(19))
    rows = [
        (None, long_text, "en", "src0", 1),
        (900, None, None, None, None),
        (901, "", "en", "src0", 0),
        *[(902, long_text, None, None, None)] * 2,
        (903, long_text, "en", "src0", 1),
    ]
    docs = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMA), "score", "repeats", "domain", "token_ids"
    )
    result_df = dict(STAGES)[name](spark, docs, corpus_dir)
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(kept_ids)
    assert name == "byte_bpe" or result_df.columns == list(DOCUMENT_COLUMNS)
