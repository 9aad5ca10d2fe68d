"""Small test corpora. All texts are synthetic."""

import os
import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from docketlens.operators.frames import create_literal_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\t ",
        "a",
        "  two  gaps  ",
        "Ünï İi ß ΑΣ \u212a e\u0301",
        "a\tb\r\nc\n",
    ),
    *(
        "no\u00a0break\u2003wide\u0085\x1c",
        "日本語のテキスト 🙂 \U0010fffd",
        "nul\x00byte",
    ),
    *(
        "<s> </s> <unk> <0x41>",
        "<|endoftext|> <|ENDOFTEXT|>",
        "it's 3×.5, é, ÷, done.\n",
    ),
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row ids kept score counts size sketch key count component features peers distance n_words start
    length offset rank block tile page host path digest rule findings encoded height name text_hash
""".split()

_SYLLABLES = "ta ri mo ken sul an the or ly ing po de".split()
_STOP_WORDS = "the of and to in a is that it for".split()


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def words(rng: random.Random, count: int) -> list[str]:
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, n_sentences: int) -> str:
    sentences = (" ".join(words(rng, rng.randint(6, 14))) for _ in range(n_sentences))
    return "".join(
        f"{text.capitalize()}.{rng.choice('   ' + chr(10))}" for text in sentences
    )


def generate_corrupted_text(rng: random.Random) -> str:
    """Generate text corrupted with symbol noise, all caps or repeated words."""
    corrupt_word = rng.choice(
        [
            lambda w: f"{w}###",
            lambda w: f"{w} |",
            lambda w: f"{w.upper()}!!",
            lambda w: f"{w} " * 4,
        ]
    )
    return " ".join(map(corrupt_word, words(rng, rng.randint(150, 300))))


def with_conflicting_columns(df):
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        {n: lit(n) for n in CONFLICTING_COLUMN_NAMES if n not in df.columns}
    )


def documents(spark, rows):
    """Build a documents DataFrame from (ID, text) rows with optional language and source."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return with_conflicting_columns(
        create_literal_df(spark, padded_rows, DOCUMENT_SCHEMA)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_prose(random.Random(0), 12_000)]))
    return [*rows, rows[4], (5, "another text"), (None, "no id")]


def run_sql(folder: str, table: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        return pa.table(connection.sql(query))
