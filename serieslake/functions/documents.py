"""Strict parsing of JSON documents that contain an array of records.

Each record is kept as a JSON string, so a field of the wrong type invalidates neither the record
nor the document. Non-object elements become null, which preserves the positions of the others.
Number literals are kept verbatim: `1.10` stays `1.10`, with no precision lost to a double.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# An opening brace directly after a quote. In valid JSON this only occurs inside a string.
_QUOTED_BRACE = r'"(?:\{|\\u007[bB])'
# Matches text that could be a non-string JSON value read as a string.
_AMBIGUOUS_JSON_TEXT = r'\A(?:["\[{]|(?:true|false|[-+.0-9eE]++)\z)'

# Spark re-serializes parsed numbers. Literals that would change are wrapped in strings before
# parsing and restored afterwards. The marker is random so it cannot collide with document content.
_NUMBER_MARKER = uuid.uuid4().hex
_SAFE_TOKEN = r'[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?[0-9]++(?![.eE])'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_LOSSY_NUMBER = rf"\G((?:{_SAFE_TOKEN})*+)({_NUMBER})(?=\s*+[,\]}}])"
_SEPARATORS = re.compile(r"[\s:,]*")


def parse_strict_json(document: Column, schema: str) -> Column:
    """Call `from_json` with Spark's default non-standard JSON extensions disabled."""
    return F.from_json(document, schema, _STRICT_JSON_OPTIONS)


def array_records(document: Column) -> Column:
    """Return the elements of a JSON array, or null if the document is not exactly one array."""
    return _records(
        document, '["%s"]', lambda text: parse_strict_json(text, "array<array<string>>")
    )


def envelope_records(document: Column) -> Column:
    """Return the elements of `data`, or null unless the document is one object with that array."""
    schema = "array<struct<data: array<string>>>"
    return _records(
        document,
        '{"data":["%s"]}',
        lambda text: parse_strict_json(text, schema)["data"],
    )


def envelope_data(document: Column) -> Column:
    """Extract the raw text of the `data` array. Null whenever `envelope_records` is null."""
    extract_udf = F.arrow_udf(_extract_data_field, "string").asNondeterministic()
    return extract_udf(F.when(envelope_records(document).isNotNull(), document))


def may_have_lossy_number(document: Column) -> Column:
    """Return whether the document may contain a number literal that Spark would reformat."""
    return document.rlike("[0-9][.eE]|-0")


def extract_raw_fields(record: Column, *names: str) -> Column:
    """Return the named fields as an array of strings, keeping number literals verbatim."""
    parsed = parse_strict_json(
        _marked(record), ", ".join(f"`{name}` string" for name in names)
    )
    values = F.transform(
        F.array(parsed), lambda struct: F.array(*(struct[name] for name in names))
    )
    return F.transform(values[0], _strip_number_markers)


def members(record: Column, *names: str) -> Column:
    """Return the named fields as a struct of variants, which preserve their JSON types."""
    return parse_strict_json(record, ", ".join(f"`{name}` variant" for name in names))


def is_string(variant: Column) -> Column:
    """Return whether the value is a JSON string."""
    return F.schema_of_variant(variant).eqNullSafe("STRING")


def is_string_field(record: Column, name: str, text: Column) -> Column:
    """Return whether the field read as `text` is a JSON string, reparsing only if ambiguous."""
    return ~text.rlike(_AMBIGUOUS_JSON_TEXT) | is_string(members(record, name)[name])


def is_integer(variant: Column, data_type: str) -> Column:
    """Return whether the value is a JSON integer (no fraction or exponent) that fits the type."""
    in_range = F.try_variant_get(variant, "$", data_type).isNotNull()
    return F.schema_of_variant(variant).eqNullSafe("BIGINT") & in_range


def _records(
    document: Column, template: str, parse_documents: Callable[[Column], Column]
) -> Column:
    """Extract the records from a document shaped like `template`.

    `parse_documents` takes a JSON array of such documents and returns the elements of each.
    """
    # Spark stops after a document's first value and ignores trailing content. To detect that, wrap
    # the document in an array, followed by a sentinel document containing its digest. The sentinel
    # parses as the second and last element only if the document is exactly one value.
    digest = F.md5(document)
    with_sentinel = F.concat(
        F.lit("["), _marked(document), F.format_string(f",{template}]", digest)
    )
    validated = F.filter(
        F.array(parse_documents(with_sentinel)),
        lambda docs: F.slice(docs, 2, 2) == F.array(F.array(digest)),
    )
    # When read as text, a string containing a JSON object is indistinguishable from the object.
    # Reparse the rare documents that may contain one with those braces masked.
    masked = F.concat(
        F.lit("["), F.regexp_replace(document, _QUOTED_BRACE, '"_'), F.lit("]")
    )
    masked_elements = F.when(
        document.rlike(_QUOTED_BRACE), F.get(parse_documents(masked), 0)
    )
    return F.zip_with(
        F.get(F.get(validated, 0), 0),
        F.coalesce(masked_elements, F.array()),
        lambda element, masked_element: F.when(
            F.coalesce(masked_element, element).startswith("{"),
            _strip_number_markers(element),
        ),
    )


def _marked(document: Column) -> Column:
    marked = F.regexp_replace(
        document, _NEXT_LOSSY_NUMBER, f'$1"<{_NUMBER_MARKER}$2>{_NUMBER_MARKER}"'
    )
    return F.when(may_have_lossy_number(document), marked).otherwise(document)


def _strip_number_markers(text: Column) -> Column:
    restored = F.regexp_replace(text, f'"?<{_NUMBER_MARKER}|>{_NUMBER_MARKER}"?', "")
    return F.when(text.contains(_NUMBER_MARKER), restored).otherwise(text)


def _extract_data_field(envelopes: pa.Array) -> pa.Array:
    decode = json.JSONDecoder(parse_int=str, parse_float=str).raw_decode

    def extract_data(envelope: str) -> str | None:
        data, end = None, envelope.index("{") + 1
        while envelope[(start := _SEPARATORS.match(envelope, end).end())] != "}":
            key, end = decode(envelope, start)
            start = _SEPARATORS.match(envelope, end).end()
            end = decode(envelope, start)[1]
            data = envelope[start:end] if key == "data" else data
        return data

    return pa.array(
        [text and extract_data(text) for text in envelopes.to_pylist()], pa.string()
    )
