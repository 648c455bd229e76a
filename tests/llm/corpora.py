"""Small test corpora. All texts, URLs and labels are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcadence.sources.tables import create_small_df

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ten",
    "ur",
    "ra",
    "é",
    "schö",
    "vi",
    "an",
    "do",
    "ñu",
    "ste",
)

# Tokenizer edge cases: unusual whitespace, combining marks, special tokens and long character runs.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "a",
    " leading and trailing ",
    "two  spaces,\ttabs\r\nand\n\n  lines \n",
    "It's I'LL we've 'tis ' s don't",
    "no\u00a0break \u00a0 x\u2003 \u2003y \u3000 z \u0085 w \x1c v \x1f\x1f",
    "e \u0301 accent e\u0301 ΟΔΟΣ ΟΔΟΣ İstanbul ß",
    "▁marks ▁ a▁ b ▁▁c",
    "<|endoftext|> x<|startoftext|>y <s> </s> <unk>",
    "日本語のテキスト 中文 한국어 🙂🙂 👩‍👩‍👧",
    "nul\x00 \x00 \x7f 12345 3.14 1,000,000",
    "a" * 3000,
    " " * 500 + "x",
    "same row",
    "same row",
)


def make_random_words(count: int, rng: random.Random) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, rng: random.Random) -> str:
    """Generate random sentences with `count` words in total."""
    sentences = (
        make_random_words(min(9, count - start), rng) for start in range(0, count, 9)
    )
    return " ".join(f"{' '.join(sentence).capitalize()}." for sentence in sentences)


def junk(count: int, rng: random.Random) -> str:
    """Generate low-quality text that is all caps, repetitive or symbol-heavy."""
    words = make_random_words(count, rng)
    variants = (
        "!! ".join(words).upper(),
        " ".join(words[:1] * count),
        "### ".join(words),
    )
    return rng.choice(variants)


def make_mixed_character_texts(count: int, rng: random.Random) -> list[str]:
    """Generate short texts that mix letters, symbols and whitespace variants in random order."""
    parts = [
        *"aZ1é語.,!?'-  \n\n\r\t\x1c\x85\xa0\u2028\u3000\u0301▁",
        "'s",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(parts, k=rng.randint(1, 24))) for _ in range(count)]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return make_documents_df_with_ids(spark, enumerate(texts))


def make_documents_df_with_ids(
    spark: SparkSession, rows: Iterable[Sequence]
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns."""
    return df.withColumns({name: F.lit("clash") for name in names})


def uses_python(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        marker in plan for marker in ("Python", "Pandas", "InArrow", "ExistingRDD")
    )
