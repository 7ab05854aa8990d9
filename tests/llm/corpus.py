"""Small test corpora. All texts and vectors are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_SYLLABLES = ["ka", "lo", "mi", "ten", "ur", "ést", "ßo", "ing", "the", "a"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    " leading and trailing \n",
    "ÉCOLE école İ ΟΔΟΣ e\u0301 no\u00a0break \u00a0 wide\u3000 \u3000space \x1c \x85 nul\x00here",
    "it's we'LL they've 12345 6.7 <|endoftext|> 😀😀 漢字かな русский текст",
    "tabs\t\tand\n\n\n  runs   of \r\n space ",
]


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def generate_prose(rng: random.Random, num_words: int) -> str:
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip().capitalize()


def make_edge_case_corpus(
    seed: int, size: int = 40, longest: int = 30_000
) -> list[tuple]:
    """Return shuffled ``(doc_id, text)`` rows: prose, edge cases, a long text and a duplicate."""
    rng = random.Random(seed)
    texts = [
        generate_prose(rng, rng.randint(1, 200)) for _ in range(size)
    ] + EDGE_CASE_TEXTS
    rows = [
        (3 * index - 7, text)
        for index, text in enumerate([*texts, generate_prose(rng, longest)])
    ]
    rows.append(rows[0])
    rng.shuffle(rows)
    return rows


def make_df(spark, rows, columns: dict, extra_columns=(), partitions: int = 3):
    """Build a DataFrame, adding ``extra_columns`` to test collisions with a job's own columns."""
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    for name in extra_columns:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(partitions)


def documents(spark, rows, *extra_columns, partitions: int = 3):
    return make_df(
        spark,
        rows,
        {"doc_id": pa.int64(), "text": pa.string()},
        extra_columns,
        partitions,
    )


def make_vectors_df(spark, rows, *extra_columns):
    return make_df(
        spark,
        rows,
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())},
        extra_columns,
    )
