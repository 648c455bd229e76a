"""Enrich order lines with article and molecule data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxcadence.columns import ARTICLE, MOLECULE, PURCHASE
from rxcadence.operators.skew import LookupTable
from rxcadence.sources.tables import OrderData

CLASS_LENGTH = 6
_HAS_CLASSES = "product_atc_who IS NOT NULL AND product_atc_ephmra IS NOT NULL"


def build_product_catalog(articles: DataFrame, molecules: DataFrame) -> LookupTable:
    """Build a lookup with one row per article and molecule, numbered per pharmacode by `match_no`.

    All lines with the same pharmacode match the same catalog rows. Numbering the matches before
    the join avoids shuffling the lines and keeps streaming enrichment stateless.
    """
    window = Window.partitionBy("official_pharmacode").orderBy(*ARTICLE, *MOLECULE)
    catalog = _join_articles_and_molecules(articles, molecules).withColumn(
        "match_no", F.row_number().over(window)
    )
    return LookupTable(catalog, ["official_pharmacode"])


def with_drug_class(
    lines: DataFrame, class_column: str = "product_atc_ephmra"
) -> DataFrame:
    """Filter to lines with both drug classes, add `product_atc` and default DOT per unit to 1."""
    return lines.filter(_HAS_CLASSES).withColumns(
        {
            "official_pharmacode": F.expr("bigint(official_pharmacode)"),
            "product_atc": F.substring(class_column, 1, CLASS_LENGTH),
            "product_dot_unit_pcg": F.expr("coalesce(product_dot_unit_pcg, 1D)"),
        }
    )


def enrich(lines: DataFrame, catalog: LookupTable) -> DataFrame:
    """Return one row per line and catalog match, dropping lines without a match or drug class."""
    return catalog.attach(with_drug_class(lines))


def enrich_orders(data: OrderData) -> DataFrame:
    return enrich(data.lines, build_product_catalog(data.articles, data.molecules))


def purchases(enriched: DataFrame, *extra_columns: str) -> DataFrame:
    """Filter to rows with a customer and select the columns needed for purchase histories."""
    return enriched.filter("cust_no IS NOT NULL").selectExpr(
        *PURCHASE, "mixed_dot", *extra_columns
    )


def audit_enrichment_stages(data: OrderData) -> DataFrame:
    """Count rows, lines and customers after each enrichment stage, scanning the lines once.

    Lines are weighted by their match count to avoid join fan-out.
    """
    article_counts = data.articles.groupBy(
        F.col("pharmacode").alias("official_pharmacode")
    ).agg(F.expr("count(*) AS articles"))
    match_counts = (
        _join_articles_and_molecules(data.articles, data.molecules)
        .groupBy("official_pharmacode")
        .agg(F.expr("count(*) AS matches"))
    )
    join_keys = ["official_pharmacode"]
    fan_out = LookupTable(article_counts.join(match_counts, join_keys), join_keys)

    # Stage name -> (filter condition, output rows per line at that stage).
    stages = {
        "loaded": ("true", "1"),
        "articles": ("articles IS NOT NULL", "articles"),
        "molecules": ("true", "matches"),
        "classes": (_HAS_CLASSES, "matches"),
        "customer": ("cust_no IS NOT NULL", "matches"),
        "product": ("pharm_no IS NOT NULL", "matches"),
    }
    conditions, customer_aggs, stage_aggs = [], [], []
    for stage_no, (stage, (condition, weight)) in enumerate(stages.items(), start=1):
        conditions.append(condition)
        predicate = " AND ".join(conditions)
        customer_aggs.append(
            F.expr(f"sum(if({predicate}, {weight}, 0)) AS rows_{stage_no}")
        )
        customer_aggs.append(F.expr(f"count_if({predicate}) AS lines_{stage_no}"))
        stage_aggs.append(
            f"struct({stage_no} AS stage_no, '{stage}' AS stage,"
            f" zeroifnull(sum(rows_{stage_no})) AS row_count,"
            f" zeroifnull(sum(lines_{stage_no})) AS line_count,"
            f" count_if(lines_{stage_no} > 0 AND cust_no IS NOT NULL) AS customers)"
        )
    return (
        fan_out.attach(data.lines, "left")
        .groupBy("cust_no")
        .agg(*customer_aggs)
        .selectExpr(f"array({', '.join(stage_aggs)}) AS stages")
        .selectExpr("inline(stages)")
    )


def _join_articles_and_molecules(
    articles: DataFrame, molecules: DataFrame
) -> DataFrame:
    return (
        articles.filter("pharmacode IS NOT NULL")
        .selectExpr("bigint(pharmacode) AS official_pharmacode", *ARTICLE)
        .join(molecules.selectExpr("art_anr", *MOLECULE), "art_anr", "left")
    )
