"""Build a tokenized corpus from raw documents: filter, deduplicate, mix and encode.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last return `DOCUMENT_COLUMNS` and drop any extra columns, regardless of name. Empty input
produces empty output, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcadence.llm import byte_bpe, recipe
from rxcadence.llm.jaccard_join import jaccard_join
from rxcadence.llm.mixing import mix_sources
from rxcadence.llm.pieces import tokenizer_file
from rxcadence.llm.quality import classify_quality
from rxcadence.llm.repeated_passages import find_repeats, deduplicated_text
from rxcadence.llm.stages import resume_stages, run_stages, stage_report
from rxcadence.operators.skew import LookupTable
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the `labels` table.

    Null text is scored as an empty string. Rows sharing an id are all dropped if any is rejected.
    Rows with a null id are kept.
    """
    scores = classify_quality(docs, read_table(spark, sf_dir, "labels"))
    return _exclude_documents(docs, scores.filter("predicted = 0"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Rows with no words or a null id are kept. Rows sharing an id are kept or dropped together.
    """
    return _exclude_documents(docs, jaccard_join(docs).filter("doc_id != component_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 100 or more bytes that occur earlier in the corpus, and update `n_chars`.

    Partially covered multi-byte characters are removed entirely, and fully duplicated documents
    are dropped. Rows with no repeated passages, including those with a null text or id, are
    unchanged. Duplicate rows get the same edits and do not count as repeats of each other.
    """
    has_repeats = F.size("repeats") > 0
    is_full_repeat = F.expr(
        "get(repeats, 0).end - get(repeats, 0).start = octet_length(text)"
    )
    n_chars = F.when(has_repeats, F.length("text").cast("long")).otherwise(
        F.col("n_chars")
    )
    return (
        find_repeats(docs.select(*DOCUMENT_COLUMNS))
        .filter(~(has_repeats & is_full_repeat))
        .withColumn("text", deduplicated_text())
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target mixture weights, returning each document zero, one or two times.

    A null language or source forms its own leaf in the mixture. Rows with a null id or no words
    are never sampled, and duplicate rows are sampled together.
    """
    docs = docs.select(*DOCUMENT_COLUMNS).filter("doc_id IS NOT NULL")
    join_key = F.struct("doc_id", "lang", "source").alias("document")
    sampled_keys = mix_sources(recipe.with_domain(docs), recipe.MIXTURE).select(
        join_key
    )
    # Sort-merge join: both sides have similar row counts, and the shuffle interleaves the sources.
    sampled_docs = docs.select("*", join_key).join(
        sampled_keys.hint("merge"), "document"
    )
    return sampled_docs.select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return `doc_id`, `lang`, `source`, `token_ids` and `n_tokens`.

    The stage fails if the ids do not decode back to the original text. Null or empty text yields
    no tokens, and duplicate rows are preserved.
    """
    vocabulary = byte_bpe.ByteBpe.from_rank_file(tokenizer_file(recipe.BPE_RANKS))
    encoded = byte_bpe.encode(docs, vocabulary, verify=True)
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", "token_ids", n_tokens)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each one to Parquet.

    If `output_dir` is set, stage outputs are kept there along with a `report` of what each stage
    retained per source, and an interrupted run resumes after its last completed stage.
    """
    if output_dir is None:
        return run_stages(spark, STAGES, sf_dir)
    output = OutputFolder(spark, output_dir)
    tokens = resume_stages(output, STAGES, sf_dir, inputs=("documents", "labels"))
    output.write_table("report", stage_report(output, STAGES, sf_dir))
    return tokens


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    excluded_ids = LookupTable(excluded.select("doc_id"), ["doc_id"])
    return excluded_ids.attach(
        docs.select(*DOCUMENT_COLUMNS), "left_anti", salt_by="text"
    )
