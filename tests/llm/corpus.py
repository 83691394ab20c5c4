"""Small test corpora. All text, insults and PII in these tests are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' internal columns, plus two that need quoting.
CLASHING_NAMES = (
    *(
        "row",
        "document",
        "key",
        "draw",
        "size",
        "score",
        "kept",
        "group",
        "count",
        "counts",
    ),
    *(
        "set",
        "removed",
        "cut",
        "extra",
        "length",
        "shard",
        "serial",
        "_salt",
        "a.b",
        "c`d",
    ),
)
INSULTS = ("blockhead", "nitwit", "dunce", "numbskull")

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def prose(seed, words=80, per_line=16, syllables=2):
    """Generate lines of random words, so that texts from different seeds share no shingles."""
    rng = random.Random(seed)
    tokens = ["".join(rng.choices(_SYLLABLES, k=syllables)) for _ in range(words)]
    return "\n".join(
        " ".join(tokens[i : i + per_line]) for i in range(0, words, per_line)
    )


def replace_words(text, positions, prefix="changed"):
    """Replace each space-delimited word at `positions` with `prefix` followed by its index."""
    words = enumerate(text.split(" "))
    return " ".join(f"{prefix}{i}" if i in positions else word for i, word in words)


def insulting(seed, words=80):
    """Generate random text that ends with three insults."""
    return f"{prose(seed, words)} {' '.join(random.Random(seed).sample(INSULTS, 3))}"


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (4, "One", None, "a"),
    (5, "ONE", "en", ""),
    (6, "É é é 中文 😀\x00 <|endoftext|> #$ a\nb\n\nb\n \n ", "zh", "é"),
    (7, "la " * 60, "en", "a"),
    (8, prose(8), "en", "b"),
    (8, prose(8), "en", "b"),
    (8, prose(9), "de", "b"),
    (None, prose(8), "en", "b"),
    (None, prose(10), "en", "b"),
    (None, None, None, None),
    (-(2**63), prose(11, 3000), "en", "c"),
    (2**63 - 1, "x" * 5000 + " " + "x" * 4999 + "y", "en", "c"),
]


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    full_rows = [
        (*row, "en", "web")[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in full_rows], SCHEMA
    )
    return spark.createDataFrame(table).coalesce(3)


def with_clashing_columns(df):
    """Add a literal column for each of `CLASHING_NAMES`, using the name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def make_edge_case_documents(spark):
    """Create a DataFrame of the edge-case rows with the clashing columns added."""
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
