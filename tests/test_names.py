import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from rxcadence.functions.names import company_key, product_key, snake_case
from rxcadence.plans.lines_sql import company_key_sql, product_key_sql
from rxcadence.sources.tables import create_small_df
from tests.comparing import assert_same_rows, run_sql


def apply_to_names(spark, normalize, names) -> dict:
    df = create_small_df(spark, zip(names), "name string")
    return dict(df.select("name", normalize("name")).collect())


def test_company_key_normalizes_names(spark):
    # These company names are synthetic.
    expected = {
        None: "unknown",
        "NA": "unknown",
        "NA na": "unknown_na",
        "Nana na-na": "nana_unknownna",
        "N/A": "na",
        "éna": "éna",
        "na\u0301": "na\u0301",
        "  Acme Pharma AG  ": "acme_pharma",
        "Acme\u00a0\tLtd.": "acme",
        "Müller GmbH & Co. KG": "müller__and",
        "Alpha S.A. Beta": "alpha__beta",
        "A&B": "aandb",
        "Co&Co co_op": "coandco_co_op",
        "Nord-Süd Ltd.": "nordsüd",
        "AG": "",
        "AG\nna": "unknown",
        "": "",
    }
    assert apply_to_names(spark, company_key, expected) == expected


def test_product_key_normalizes_names(spark):
    expected = {
        None: "unknown",
        "_Vit. D3_": "vit_d3",
        "Co-Amoxi": "co-amoxi",
        "A + B + C": "a_b___c",
        "Zink (5%)": "zink_5",
        "a,b/c\tÉ": "a,b/c\té",
        "__": "",
    }
    assert apply_to_names(spark, product_key, expected) == expected


def test_converts_header_names_to_snake_case(spark):
    expected = {
        "Product ATC (WHO)": "product_atc_who",
        "Product DOT/Unit": "product_dot_unit",
    }
    assert apply_to_names(spark, snake_case, expected) == expected


NAME_FRAGMENTS = [
    "na",
    "NA",
    "ag",
    "Co",
    "x",
    "ü",
    "\u0301",
    "7",
    "$1",
    *" \t\n\u00a0_&.-+\\",
]


@given(
    st.lists(
        st.lists(st.sampled_from(NAME_FRAGMENTS)).map("".join),
        min_size=100,
        unique=True,
    )
)
def test_keys_of_arbitrary_names_match_reference_sql(spark, tmp_path, names):
    df = create_small_df(spark, zip(names), "name string")
    pq.write_table(df.toArrow(), tmp_path / "names.parquet")
    keys_df = df.select(
        "name", company_key("name").alias("c"), product_key("name").alias("p")
    )
    sql = f"SELECT name, {company_key_sql('name')} AS c, {product_key_sql('name')} AS p FROM names"
    assert_same_rows(keys_df, run_sql(sql, tmp_path))
