"""Small corpora that the tests build. All texts in here are made up for the tests."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

SYLLABLES = "ba be bo da di ka ko la le mi mo na nu pa ra ri sa so ta tu".split()
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "ids score kept start length offset digest node bucket class_id class_size n_tokens row block "
    "shard sequence_id pool draw copy spans training label count document place _salt _key _rows"
).split()


def words(num_words: int, seed: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(num_words: int, seed: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate synthetic text with twelve words per sentence and two sentences per line."""
    word_list = words(num_words, seed, syllables)
    sentences = [
        " ".join(word_list[i : i + 12]).capitalize() + "."
        for i in range(0, num_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 2]) for i in range(0, len(sentences), 2)
    )


EDGE_CASE_ROWS: Rows = [
    (1001, None),
    (1002, ""),
    (1003, " \n\t \r\n"),
    (1004, "x"),
    (None, generate_prose(40, 901)),
    (None, None),
    (1005, generate_prose(60, 902)),
    (1005, generate_prose(60, 902)),
    (1005, generate_prose(50, 903)),
    (
        -(2**63),
        "Ünïcödé 漢字かな 🙂 é\u0301 ΟΔΟΣ İ. \u00a0 \u2003 a\u3000 b\x00c \x1c \x85 d",
    ),
    (2**63 - 1, "It's we'll 'd  two  spaces \n\n 12345 <|endoftext|>, end.  "),
    (1006, "12 34 ... !!! ### | <>"),
    (1007, generate_prose(30_000, 904)),
    (1008, "z" * 5_000),
    (1009, "\n" * 3_000),
]


def table(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, with extra columns to test name collisions."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    docs = spark.createDataFrame(pa.table(columns)).repartition(num_partitions)
    return docs.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
