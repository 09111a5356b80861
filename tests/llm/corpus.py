"""Small test corpora and plain Python reference implementations for several operators. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id node parent count size start end row document class score fingerprint group position shard".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "12 34 !?",
    "naïve 世界 😀 \u00a0 e\u0301 \x00 end",
    "x" * 3000,
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po ve da"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, texts: Iterable, more: Iterable[tuple] = ()
) -> DataFrame:
    """Build a corpus from `texts` (ids start at 0) and the (id, text) rows in `more`, adding conflicting columns."""
    return with_conflicting_columns(
        make_dataframe(
            spark, "doc_id long, text string", [*enumerate(texts), *more]
        ).repartition(3)
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
