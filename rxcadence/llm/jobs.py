"""Jobs that run the corpus operators on full tables with production settings.

Each job takes a SparkSession and the directory containing the `documents`, `labels`, `pages` and
`embeddings` tables. See the operator docstrings for how nulls, ties and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcadence.llm import recipe
from rxcadence.llm.byte_bpe import ByteBpe, audit_round_trip
from rxcadence.llm.embedding_dedup import dedup_embeddings
from rxcadence.llm.jaccard_join import jaccard_join
from rxcadence.llm.licenses import scan_licenses
from rxcadence.llm.mixing import mix_sources
from rxcadence.llm.pieces import tokenizer_file
from rxcadence.llm.quality import classify_quality
from rxcadence.llm.repeated_passages import find_repeats, deduplicated_bytes
from rxcadence.llm.texts import utf8_bytes
from rxcadence.llm.token_counts import count_tokens
from rxcadence.llm.top_k_search import quantize_embedding, top_inner_products
from rxcadence.llm.url_filter import filter_urls, mine_block_rules, url_path
from rxcadence.sources.tables import read_table


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using explicit rules, falling back to rules mined from the labels.

    The last number in a page's URL path is its document id. A page is an unwanted example if that
    document is labelled toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages")
    doc_id = F.regexp_extract(url_path("url"), r"/(\d+)\D*$", 1).try_cast("long")
    examples = (
        pages.select("url", doc_id.alias("doc_id"))
        .join(
            read_table(spark, data_dir, "labels").select("doc_id", "quality", "toxic"),
            "doc_id",
        )
        .selectExpr("url", "quality = 0 OR toxic = 1 AS unwanted")
    )
    return filter_urls(pages, recipe.URL_RULES, mine_block_rules(examples))


def nearest_vectors(
    spark: SparkSession, data_dir: str, query_stride: int = 50
) -> DataFrame:
    """Find the top 5 neighbors by quantized inner product for ids divisible by `query_stride`."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize_embedding()
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_stride == 0), vectors
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the 2,048-token context limit."""
    tokenizer = tokenizer_file(recipe.COUNTING_TOKENIZER, tokenizer_dir)
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    vocabulary = ByteBpe.from_rank_file(tokenizer_file(recipe.BPE_RANKS, tokenizer_dir))
    return audit_round_trip(read_table(spark, data_dir, "documents"), vocabulary)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("notices")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 100+ bytes that repeat earlier text, and hash the rest."""
    return find_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        F.length(utf8_bytes()).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(repeats, 0L, (sum, span) -> sum + span.end - span.start) AS n_removed"
        ),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(deduplicated_bytes(), 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by the same label and a cosine similarity of at least 0.93."""
    return dedup_embeddings(read_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    labels = read_table(spark, data_dir, "labels")
    return classify_quality(read_table(spark, data_dir, "documents"), labels)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mixture, returning one row per sampled document and epoch."""
    documents = recipe.with_domain(read_table(spark, data_dir, "documents"))
    return mix_sources(documents, recipe.MIXTURE)
