"""Synthetic documents for the tests."""

import random
from itertools import product

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from storylake.sources.literals import create_literal_df

SYLLABLES = "ba ko mi tu re lo sa ne vi du pe ga fo zi hu ça".split()
VOCABULARY = [
    "".join(parts) for n in (1, 2, 3) for parts in product(SYLLABLES, repeat=n)
]
FREQUENCIES = [1 / (rank + 3) for rank in range(len(VOCABULARY))]

# Column names that the operators use internally.
CLASHING_NAMES = (
    """row key count size start data home shingle group component score label kept
    keep_id chunks recipe host path paths payload digest original item_id n_tokens token_ids serial
    place _salt _slice""".split()
)


def generate_prose(seed, num_words):
    """Generate sentences from a mix of frequent and rare synthetic words."""
    words = random.Random(seed).choices(VOCABULARY, FREQUENCIES, k=num_words)
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(words))


def edited(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` random words replaced by words that occur nowhere else."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"x{seed}x{i}"
    return " ".join(words)


def table(spark, rows, schema):
    """Build a DataFrame from ``rows``, adding columns that collide with the operators' internal names."""
    df = create_literal_df(spark, rows, StructType.fromDDL(schema))
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text)`` tuples."""
    return table(spark, rows, "doc_id long, text string")


def pages(spark, rows):
    """Build a pages DataFrame from ``(page_id, url, html)`` tuples."""
    return table(spark, rows, "page_id long, url string, html string")


def index_by_first_column(df):
    """Collect a DataFrame into a dict keyed by its first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def load_sample_texts(spark, data_dir):
    """Load the text of each sample document, keyed by document ID."""
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    return {doc_id: text or "" for doc_id, text in rows}
