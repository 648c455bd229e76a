import pytest

from rxcadence.llm.__main__ import main
from rxcadence.llm.stages import resume_stages, run_stages, stage_report
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import read_table, create_small_df

SCHEMA = "doc_id long, text string, source string"
ROWS = [(1, "é", "web"), (2, "two", "web"), (3, None, None), (4, "four", "news")]


def drop_first(spark, docs, data_dir):
    return docs.filter("doc_id > 1")


def encode(spark, docs, data_dir):
    return docs.filter("source = 'web'").selectExpr(
        "source", "array(7, 8) AS token_ids"
    )


def fail_while_writing(spark, docs, data_dir):
    return docs.selectExpr("string(raise_error('stopped by the test')) AS source")


STAGES = [("drop", drop_first), ("encode", encode)]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    create_small_df(spark, ROWS, SCHEMA).write.parquet(
        f"{tmp_path}/data/documents.parquet"
    )
    return f"{tmp_path}/data"


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, f"{tmp_path}/out")


def test_failed_run_resumes_after_last_completed_stage(spark, data_dir, output):
    with pytest.raises(Exception, match="stopped by the test"):
        resume_stages(output, [STAGES[0], ("encode", fail_while_writing)], data_dir)
    resumed_df = resume_stages(
        output, [("drop", fail_while_writing), STAGES[1]], data_dir
    )
    assert (
        resumed_df.collect()
        == run_stages(spark, STAGES, data_dir).collect()
        == [("web", [7, 8])]
    )
    rerun_df = resume_stages(
        output, [(name, fail_while_writing) for name, _ in STAGES], data_dir
    )
    assert rerun_df.collect() == resumed_df.collect()


def test_resume_rejects_changed_stages_or_inputs(spark, data_dir, output):
    resume_stages(output, STAGES, data_dir)
    with pytest.raises(ValueError, match="other inputs or stages"):
        resume_stages(output, STAGES[1:], data_dir)
    create_small_df(spark, ROWS[:1], SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet", "append"
    )
    with pytest.raises(ValueError, match="other inputs or stages"):
        resume_stages(output, STAGES, data_dir)


def test_report_tracks_metrics_by_source_and_stage(data_dir, output):
    resume_stages(output, STAGES, data_dir)
    report_df = stage_report(output, STAGES, data_dir)
    assert sorted(report_df.filter("source = 'web'").drop("source").collect()) == [
        (0, "documents", 2, 5, None),
        (1, "drop", 1, 3, None),
        (2, "encode", 1, None, 2),
    ]
    assert report_df.filter("source IS NULL").count() == 2


def test_empty_input_yields_empty_output_and_report(spark, tmp_path, output):
    create_small_df(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert resume_stages(output, STAGES, str(tmp_path)).isEmpty()
    assert stage_report(output, STAGES, str(tmp_path)).isEmpty()


def test_cli_saves_output_under_job_name(spark, data_dir, output):
    main(["repeated_passages", "--data", data_dir, "--output", output.root])
    saved_df = read_table(spark, output.root, "repeated_passages").select(
        "doc_id", "n_bytes"
    )
    assert sorted(saved_df.collect()) == [(1, 2), (2, 3), (3, 0), (4, 4)]
