"""Small test corpora and helpers. All text is synthetic."""

import random
import re
import string
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import length, lit

# Column names that the operators use internally, plus one that requires quoting.
COLLIDING_COLUMNS = (
    "row key found size offset score kept shard group kind block words spans fingerprint position "
    "label terms place content hash record _part _salt _draw a.b"
).split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r"),
    (9004, "one"),
    (9005, "ÉCOLE École naïve 日本語 😀 no break \x00 nul"),
    (9006, "this row comes twice in the table"),
    (9006, "this row comes twice in the table"),
    (9007, "an id with one text"),
    (9007, "the same id with quite another"),
    (None, "a row without any id"),
    (None, None),
    (-5, "x" * 50_000),
    (2**62, " ".join(f"long{i}" for i in range(30_000))),
]


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (id, text[, source]) tuples, adding all ``COLLIDING_COLUMNS``."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
    }
    docs_df = spark.createDataFrame(pa.table(columns)).repartition(partitions)
    extra_columns = {name: lit(name) for name in COLLIDING_COLUMNS}
    return docs_df.withColumns(
        {"n_chars": length("text").cast("long"), **extra_columns}
    )


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(20)}"
    return " ".join(words)


def tokenize(text, pattern=r"[^\x20\x09-\x0D]+"):
    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return re.findall(pattern, (text or "").translate(lowercase_map))


def collect_multiset(df, *columns):
    """Collect a DataFrame into a Counter of rows, preserving duplicates and ignoring order."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def assert_columns_preserved(result_df, docs_df):
    assert result_df.dtypes == docs_df.dtypes
    assert set(
        collect_multiset(result_df, *(f"`{name}`" for name in COLLIDING_COLUMNS))
    ) <= {tuple(COLLIDING_COLUMNS)}
