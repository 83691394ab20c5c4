"""Fuzz tests comparing the readers with Python's standard library on thousands of corrupted inputs.

All inputs and corruptions are synthetic.
"""

import random
from types import SimpleNamespace

from pyspark.sql import functions as F

from serieslake.functions import documents
from serieslake.sources.delimited import series_lines
from serieslake.sources.population import parse_record
from tests.brute_force import reading
from tests.support.compare import assert_rows_equal

ENVELOPE = (
    '{"data":[{"ID Nation":"N1","ID Year":2013,"Year":"2013","Population":100},'
    '{"Nation":"a\\u00f8","Year":"2014","Population":-5}],"source":[1]}'
)
JSON_FUZZ_TOKENS = [*'{}[],:"\\ 0-.e\n\t', "null", "true", "NaN", "99999999999", "/**/"]

# Each character represents one byte.
SERIES_FILE = (
    "series_id \tyear\tperiod\t value\r\nA \t2013\tQ01\t 1.5\nB\t2014\tQ02\t-2\r\n"
)
BYTE_FUZZ_TOKENS = [
    *"\t\r\n \x00\x0b\x85\xff\xc3\xe2\xf0\x80",
    "\xed\xa0\x80",
    "\xe2\x80\xa8",
]


def corrupted_copies(text, fuzz_tokens):
    """Return distinct variants of the text with up to two random insertions, deletions or replacements."""
    rng, variants = random.Random(0), set()
    for _ in range(3000):
        variant = text
        for _ in range(rng.choice([1, 2])):
            start = rng.randrange(len(variant) + 1)
            variant = (
                variant[:start]
                + rng.choice(["", *fuzz_tokens])
                + variant[start + rng.randrange(3) :]
            )
        variants.add(variant)
    return sorted(variants)


def test_corrupted_envelopes_match_reference_parser(spark):
    bodies = corrupted_copies(ENVELOPE, JSON_FUZZ_TOKENS)
    expected = []
    for body in bodies:
        data = reading.extract_data_array(SimpleNamespace(status=200, body=body)) or []
        expected += [(body, *reading.typed_record(element)) for element in data]
    records = (
        spark.createDataFrame([(body,) for body in bodies], "body string")
        .withColumn("record", F.explode(documents.envelope_records(F.col("body"))))
        .withColumn("record", parse_record(F.col("record")))
    )
    assert_rows_equal(records.select("body", "record.*"), expected)


def test_corrupted_series_files_match_reference_parser(spark):
    files = [
        text.encode("latin-1")
        for text in corrupted_copies(SERIES_FILE, BYTE_FUZZ_TOKENS)
    ]
    expected = [
        (file_id, line.line_no, line.series_id, line.year, line.period, line.value)
        for file_id, content in enumerate(files)
        for line in reading.parse_series_lines(content)
    ]
    lines = series_lines(
        spark.createDataFrame(enumerate(files), "number int, content binary")
    )
    assert_rows_equal(lines.drop("footnote_codes"), expected)
