"""Small test corpora. All texts, languages and addresses are synthetic."""

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from starmart.operators.frames import create_literal_df

SYLLABLES = {
    "north": "th er on an re ing ed st ly wh".split(),
    "east": "sch en ung ei ch keit ü ä tz ge".split(),
    "south": "ción os ad ue ñ ll ez í co ja".split(),
}

# Nulls, blanks, unusual whitespace, non-Latin scripts, a literal special token, a tie and a very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "one",
    "it's  12.5%,\n\n don't  stop 　now\x1c! ",
    "Ünï 日本語、です。 \U0001f3b5 é\x00",
    "a <|endoftext|> b",
    "same old line\nsame old line\n \n \n#1 <b> a|b",
    " ".join(f"word{i % 9001}" for i in range(30_000)),
]

# The edge-case texts, plus a duplicate row, a duplicate id with different text, a null id and a negative id.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "One"),
    (3, "another text"),
    (None, "no id at all"),
    (-7, "first of all"),
]


def generate_text(rng: Random, n_words: int, language: str = "north") -> str:
    """Generate random sentences with a skewed word distribution."""
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.choice((1, 1, 2, 3, 4))))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choices(("", ",", "."), (12, 1, 1))[0] for word in words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    """Return the distinct word shingles, lowercasing only A-Z. A non-blank text under `width` words is one shingle."""
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def documents(
    spark: SparkSession, rows: Iterable[Sequence], **extra_columns: str
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and any extra columns, coalesced to three partitions."""
    return create_literal_df(
        spark, list(rows), {"doc_id": "bigint", "text": "string", **extra_columns}
    ).coalesce(3)


def with_extra_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add columns with edge-case names and types, plus columns that collide with an operator's own column names."""
    extra_columns = [
        lit("mine").alias(name) for name in ("a.b", "fields", "_salt", "_key", *names)
    ]
    return rows.select("*", create_map(lit(1), lit(2)).alias("tags"), *extra_columns)
