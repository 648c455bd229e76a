"""Corpus configuration: URL rules, tokenizers and the training mixture."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcadence.llm.mixing import Mixture
from rxcadence.llm.url_filter import ALLOW, BLOCK, UrlRule

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

COUNTING_TOKENIZER = "word_bpe_49k.json"
BPE_RANKS = "byte_bpe_50k.tiktoken"

# Sources not listed in DOMAIN_SOURCES default to the web domain.
DEFAULT_DOMAIN = "web"
DOMAIN_SOURCES = {
    "news": ("src5", "src6", "src7", "src8", "src9", "src10", "src11"),
    "books": ("src12", "src13", "src14", "src15", "src16"),
    "science": ("src17", "src18", "src19"),
}

MIXTURE = Mixture(
    weights={
        "domain": {"web": 0.35, "news": 0.25, "books": 0.25, "science": 0.15},
        "lang": {"en": 2.0, "de": 1.0, "es": 1.0, "fr": 1.0},
    },
    corpus_share=0.8,
    max_epochs=2,
)


def with_domain(
    documents: DataFrame, domains: Mapping[str, Sequence[str]] = DOMAIN_SOURCES
) -> DataFrame:
    """Add or replace the `domain` column, mapped from `source`."""
    domain_exprs = [
        F.when(F.col("source").isin(*sources), name)
        for name, sources in domains.items()
    ]
    return documents.withColumn(
        "domain", F.coalesce(*domain_exprs, F.lit(DEFAULT_DOMAIN))
    )
