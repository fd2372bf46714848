"""Synthetic test documents, including edge cases."""

import os
import random
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from txnlake.session import create_local_df

# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "variant",
    "row",
    "digest",
    "bytes",
    "start",
    "count",
    "weight",
    "a.b",
    "Input 0",
)

# Synthetic tokenizer edge cases: unusual whitespace, contractions, combining marks, non-Latin
# scripts and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a  b \n\n c\t\r\nd  ",
    "It's, they'RE; we'll'd ''s !'t 'r'e",
    "e\u0301 A\u030a J\u030c İ ΟΔΟΣ ǅ ß ×, ÷.",
    "x\x1cy\x85z\xa0w\u2028v\u3000u\u200b t\x00",
    "日本語のテキスト。 한국어 \u1100\u1161\u11a8 😀👩‍👩‍👧 ١٢٣, ½.",
    "one <|endoftext|> two<|startoftext|>three<|endoftext|><|ENDOFTEXT|> <|endof",
    "1234567890 3.14, a1b2",
]


def generate_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]


def generate_prose(num_words: int, seed: int) -> str:
    """Generate random words with sentence punctuation."""
    rng = random.Random(seed)
    suffixes = ["", "", "", "", "", ",", "."]
    return " ".join(
        word + rng.choice(suffixes) for word in generate_words(num_words, seed)
    )


def make_documents_df(spark, rows, num_partitions: int = 3):
    """Create a DataFrame from `(doc_id, text)` rows."""
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'kept' AS `{name}`" for name in CONFLICTING_COLUMNS))


def conflicting_columns_preserved(rows) -> bool:
    return all(row[name] == "kept" for row in rows for name in CONFLICTING_COLUMNS)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(name)))


def encode_with_reference(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
