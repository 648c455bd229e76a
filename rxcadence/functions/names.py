"""Normalize free-text names into comparable keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Legal forms to strip from company names.
LEGAL_FORMS = (
    "ag gmbh sa ltd inc co corporation llc sarl bv kg se nv plc limited".split()
)

# Word characters: Unicode letters, marks, decimal digits and connectors.
WORD_CHARACTERS = r"\p{L}\p{M}\p{Nd}\p{Pc}"


def company_key(name: Column | str) -> Column:
    """A lower-case key without punctuation or legal form: "Acme Pharma AG" gives "acme_pharma".

    A missing name and the placeholder "NA" both give "unknown". Accents stay as they are.
    """
    # Match through the end of the name so that only the first placeholder is replaced.
    na_pattern = rf"(?s)[nN][aA](?<![{WORD_CHARACTERS}]..)(?![{WORD_CHARACTERS}])(.*)"
    lowercased = F.lower(
        F.regexp_replace(_fill_unknown(name), na_pattern, f"{UNKNOWN}$1")
    )
    cleaned = F.regexp_replace(
        lowercased, rf"[^a-z {WORD_CHARACTERS}\p{{IsWhite_Space}}&]", ""
    )
    collapsed = F.regexp_replace(
        F.concat(F.lit(" "), cleaned), r"\p{IsWhite_Space}+", " "
    )
    normalized = F.replace(collapsed, F.lit("&"), F.lit("and"))
    base_name = F.regexp_replace(
        normalized, f" (?:{'|'.join(LEGAL_FORMS)})(?![^ ])", " "
    )
    return F.replace(F.trim(base_name), F.lit(" "), F.lit("_"))


def product_key(name: Column | str) -> Column:
    """Return a lowercase, underscore-separated key: "Zink (5%)" -> "zink_5".

    Only the first run of repeated underscores is collapsed. Hyphens, commas and slashes are kept.
    """
    underscore = F.lit("_")
    key = F.regexp_replace(
        F.lower(F.btrim(_fill_unknown(name), underscore)), r"[ -+.]", "_"
    )
    return F.btrim(F.regexp_replace(key, r"(?s)__+(.*)", "_$1"), underscore)


NAME_KEYS = {
    "product_company": company_key,
    "main_supplier": company_key,
    "product_basename": product_key,
    "moltext": product_key,
}


def snake_case(header: Column | str) -> Column:
    """A column name for a CSV header field: "Product ATC (WHO)" gives "product_atc_who"."""
    return F.btrim(F.regexp_replace(F.lower(header), "[^a-z0-9]+", "_"), F.lit("_"))


def _fill_unknown(name: Column | str) -> Column:
    return F.coalesce(name, F.lit(UNKNOWN))
