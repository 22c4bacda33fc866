"""Synthetic texts and DataFrames for testing the corpus operators."""

import random
import re

from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row rank variant copy kept score label labels words n_words repeats spans start length ids "
    "digest node root group draw rule verdict matches offset"
).split() + ["odd.name"]


def generate_text(seed, num_words: int, vocab_size: int = 5000) -> str:
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}x" for _ in range(num_words))


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents() -> list[tuple]:
    """Return rows with null or duplicate ids, null, empty or long texts, and unusual characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "Ünï çödé \x00 😀 İ ▁   日本語 " + generate_text("odd", 60)),
        (6, generate_text("long", 200_000)),
        (7, "z" * 5000),
        (8, generate_text("twice", 70)),
        (8, generate_text("twice", 70)),
        (None, generate_text("nameless", 70)),
        (-(2**63), generate_text("lowest", 70)),
        (2**63 - 1, generate_text("highest", 70)),
    ]


def make_corpus(spark, rows):
    """Build a DataFrame from (doc_id, text) rows and add all ``CONFLICTING_COLUMNS``."""
    docs = create_df(spark, rows, "doc_id long, text string")
    return docs.select(
        "*", *[lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS]
    )


def collect_ids_and_texts(df) -> list[tuple]:
    """Collect (doc_id, text) rows, asserting the other :func:`make_corpus` columns are intact."""
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = df.collect()
    assert {row[2:] for row in rows} <= {
        tuple(f"my {name}" for name in CONFLICTING_COLUMNS)
    }
    return [row[:2] for row in rows]
