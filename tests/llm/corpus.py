"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditloom.sources.tables import create_local_table

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = "key row score group block bucket place origin root fingerprint token_ids kept count _slice a.b".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ke di lo mu na re si to vu"
) -> str:
    """Generate sentences of random pseudowords."""
    rng = Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "Two  words"),
    (
        6,
        "It's 12,345 ÄÖÜ straße İstanbul — 漢字とかな 🙂🙂 a b c \x1c\x85 é <|endoftext|>\x00\n\n  x  ",
    ),
    (7, generate_text(7, 80)),
    (7, generate_text(7, 80)),
    (7, generate_text(8, 80)),
    (None, generate_text(9, 80)),
    (None, None),
    (-(2**63), generate_text(9, 80)),
    (2**63 - 1, "1234 !? ..."),
    (8, generate_text(10, 40_000)),
    (9, "a" * 5_000),
    (10, "same line\n" * 60),
]


def create_documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that collide with the operators' column names."""
    docs_df = create_local_table(
        spark,
        ({"doc_id": doc_id, "text": text} for doc_id, text in rows),
        "doc_id bigint, text string",
    )
    return docs_df.repartition(partitions).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of nested tuples for order-independent comparison."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow"))
