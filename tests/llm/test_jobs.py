from hashlib import sha256

import numpy as np
import pytest

from rxcadence.llm import jobs, jobs_sql, recipe
from rxcadence.llm.pieces import tokenizer_file
from tests.building import load
from tests.comparing import assert_same_rows, pairwise_auc, run_sql
from tests.llm import test_repeated_passages
from tests.llm.corpora import uses_python
from tests.llm.test_byte_bpe import load_reference_encoding
from tests.llm.test_licenses import phrase_findings
from tests.llm.test_token_counts import get_reference_token_counts


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir) -> list[str]:
    return load(data_dir, "documents").sort_by("doc_id")["text"].to_pylist()


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.nearest_vectors, jobs_sql.NEAREST_VECTORS_SQL),
        (jobs.embedding_duplicates, jobs_sql.EMBEDDING_DUPLICATES_SQL),
        (jobs.near_duplicates, jobs_sql.NEAR_DUPLICATES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), run_sql(sql, data_dir))


def test_token_counts_match_reference_tokenizer(spark, data_dir, texts):
    rows = sorted(jobs.token_counts(spark, data_dir).collect())
    expected = get_reference_token_counts(
        tokenizer_file(recipe.COUNTING_TOKENIZER), texts
    )
    assert [row.n_tokens for row in rows] == expected


def test_bpe_round_trip_matches_tiktoken(spark, data_dir, texts):
    rows = sorted(jobs.bpe_round_trip(spark, data_dir).collect())
    serialized_ids = (
        " ".join(map(str, ids))
        for ids in map(load_reference_encoding().encode_ordinary, texts)
    )
    assert [row.ids_sha256 for row in rows] == [
        sha256(ids.encode()).hexdigest() for ids in serialized_ids
    ]
    assert [row.decoded_sha256 for row in rows] == [
        sha256(t.encode()).hexdigest() for t in texts
    ]


def test_license_scan_detects_phrases_and_gpl3_notices(spark, data_dir, texts):
    rows = sorted(jobs.license_scan(spark, data_dir).collect())
    assert [row[1:6] for row in rows] == list(map(phrase_findings, texts))
    assert ["gpl-3" in row.labels for row in rows] == [
        "gnu general public license, version 3" in " ".join(text.lower().split())
        for text in texts
    ]


def test_repeated_passages_match_brute_force(spark, data_dir, texts):
    rows = sorted(jobs.repeated_passages(spark, data_dir).collect())
    assert [row[1:] for row in rows] == [
        (
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for text, (spans, deduped) in zip(
            texts, test_repeated_passages.brute_force_deduplicate_passages(texts)
        )
    ]


def test_quality_scores_predict_held_out_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in load(data_dir, "labels").to_pylist()
    }
    scored_rows = jobs.quality_scores(spark, data_dir).collect()
    rows = [row for row in scored_rows if row.held_out and row.doc_id in labels]
    true_labels = [labels[row.doc_id] for row in rows]
    assert np.mean(np.equal(true_labels, [row.predicted for row in rows])) > 0.93
    assert pairwise_auc(true_labels, [row.score for row in rows]) > 0.85


def test_url_verdicts_cover_every_page_without_python_udfs(spark, data_dir):
    verdicts_df = jobs.url_verdicts(spark, data_dir)
    rows = verdicts_df.collect()
    page_ids = load(data_dir, "pages")["page_id"].to_pylist()
    assert sorted(row.page_id for row in rows) == sorted(page_ids)
    assert {(r.rule, r.verdict) for r in rows} >= {
        (r.name, r.verdict) for r in recipe.URL_RULES
    }
    assert not uses_python(verdicts_df)


def test_source_mixture_allocates_domain_budgets_by_weight(spark, data_dir):
    leaves_df = jobs.source_mixture(spark, data_dir).select(
        "domain", "lang", "source", "leaf_budget"
    )
    budgets = dict(leaves_df.distinct().groupBy("domain").sum("leaf_budget").collect())
    shares = {
        domain: budget / sum(budgets.values()) for domain, budget in budgets.items()
    }
    assert shares == pytest.approx(recipe.MIXTURE.weights["domain"], abs=1e-4)
