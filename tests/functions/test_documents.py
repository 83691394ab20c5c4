"""Tests that only complete, valid JSON is accepted. The malformed documents are synthetic."""

from serieslake.functions import documents
from serieslake.sources.population import parse_record
from tests.support.compare import assert_column_mapping


def test_array_records_preserves_object_positions(spark):
    expected = {
        "[]": [],
        ' [\n {"z": 1, "a": null}\n]\n': ['{"z":1,"a":null}'],
        '[1, null, [{}], "{}", "\\u007b}", {}]': [None, None, None, None, None, "{}"],
    }
    assert_column_mapping(spark, documents.array_records, expected)


def test_array_records_returns_null_for_malformed_or_non_array_input(spark):
    invalid = [
        None,
        "",
        "null",
        "{}",
        "[{}",
        "[{}]]",
        "[{}],[{}]",
        "[{},]",
        "[NaN]",
        "['a']",
    ]
    assert_column_mapping(spark, documents.array_records, dict.fromkeys(invalid))


def test_envelope_records_reads_only_top_level_data_field(spark):
    expected = {
        '{"data":[]}': [],
        '{"source":[{"data":[{"b":2}]}],"data":[{"a":1}]}': ['{"a":1}'],
        '{"source":{"data":[{"b":2}]}}': None,
        '{"Data":[]}': None,
        '{"data":{}}': None,
        '{"data":"[]"}': None,
        '{"data":[]} and more': None,
        '[{"data":[]}]': None,
        "<html></html>": None,
    }
    assert_column_mapping(spark, documents.envelope_records, expected)


def test_envelope_data_preserves_order_nulls_and_unknown_fields(spark):
    envelope = '{"data": [{"z": 1, "a": null}, {"z": "é"}, 7], "source": []}'
    assert_column_mapping(
        spark, documents.envelope_data, {envelope: envelope[9:-15], "{}": None}
    )


def test_envelope_data_is_extracted_verbatim(spark):
    data = '[ 12345678901234567.25, 1e400, -0, "\\u00e9\\/]", {"data": []} ]'
    envelope = (
        f' {{"source": {{"data": [1]}}, "n": "}}", "d\\u0061ta"\n: {data} , "z": 1.10}}'
    )
    assert_column_mapping(
        spark, documents.envelope_data, {envelope: data, '{"data": [1.]}': None}
    )


def test_preserves_numeric_literals(spark):
    record = '{"a":1.10,"b":[1e400,-0,7,{"c":12345678901234567.25}],"d":"2.50\\"3.0,","e":-0.0}'
    invalid = ['[{"a":01.5}]', "[{1.5:2}]", '[{"a":1.5.5}]', '[{"a":1e}]']
    assert_column_mapping(
        spark,
        documents.array_records,
        {f"[{record}]": [record]} | dict.fromkeys(invalid),
    )

    values = ["1.10", "1e400", "-1E-400", "-0", "0", "[2.50]", '{"x":1e2}', "7", "true"]
    expected = {f'{{"Nation":{value}}}': value for value in values} | {
        '{"Nation":"1.10"}': "1.10"
    }
    assert_column_mapping(
        spark, lambda record: parse_record(record)["nation"], expected
    )


def test_distinguishes_strings_from_other_json_types(spark):
    strings = ['"N1"', '"7"', '"7.5"', '"true"', '"[]"', '""']
    non_strings = ["7", "7.5", "1e400", "true", "[]", '{"a":1}']
    expected = {f'{{"m":{value}}}': value in strings for value in strings + non_strings}

    def is_string(record):
        return documents.is_string_field(
            record, "m", documents.parse_strict_json(record, "m string")["m"]
        )

    assert_column_mapping(spark, is_string, expected)
