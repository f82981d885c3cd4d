"""Synthetic texts and tables for the tests."""

import random
import re
from functools import cache

import pyarrow as pa

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    " two  words ",
    "no\u00a0break\u2003spaces\x1cand\x85controls \x00 stay",
    "ÄÖÜ İ ß ǅ Σς e\u0301 \u0301 日本語 のテキスト 😀 \U0010ffff",
    "a\r\nb\r\na\r\n\n\nb\n \n \n",
    "<s> </s> <unk> <0x41> <|endoftext|> x<|startoftext|>y",
    "it's 'll 12 345 #*$%&|<> ... \u00a0 \u00a0x \u3000 y ",
    "ha " * 40,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng, n_words):
    """Generate sentences of random synthetic words."""
    syllables = "ba de fi go ku la me ni po ra su te vi wo ing er th".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [20, 2, 2, 1])[0] for word in words
    )


@cache
def long_text(n_words=200_000):
    return generate_prose(random.Random(99), n_words)


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    column_names = [column.split()[0] for column in schema.split(", ")]
    if not rows:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(
        pa.table(dict(zip(column_names, map(list, zip(*rows))))), schema
    )


def documents(spark, texts):
    """Create a DataFrame of documents with sequential IDs starting at zero and a single source."""
    return table(spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)])


def collect_sorted_by_id(df, id_column="doc_id"):
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row[id_column] is None, row[id_column]),
    )


def with_duplicates_and_conflicting_columns(df, *column_names):
    """Duplicate every row and add columns whose names collide with an operator's internal columns."""
    return df.union(df).selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in column_names]
    )


def word_shingles(text, size=5):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }
