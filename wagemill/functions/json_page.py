"""Parse JSON responses from the paginated feed, whose record keys are not known in advance."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    from_json,
    get_json_object,
    lit,
    map_values,
    regexp_replace,
    size,
    transform,
    when,
)

PAGE_SIZE = 1000

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"\d-])*+)((?>{_NUMBER}))(?!\s*+:)'
_FLAT_OBJECTS = rf'^\[(?:\{{(?:{_STRING}|[^"{{}}\[\]])*+\}},?+)*+\]\z'

_PAGE_SCHEMA = "struct<value: array<map<string, string>>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_page_records(http_status: Column, body: Column) -> Column:
    """Parse a page's records into an array of string maps, preserving source order. Return null for an invalid page.

    A page is valid if its status is 200 and its body is a JSON object whose `value` is absent, null
    or an array of at most `PAGE_SIZE` flat objects.
    """
    # Spark ignores trailing text after a JSON value. Wrapping the body in an envelope makes that a syntax error.
    wrapped_body = concat(lit('{"page":'), body, lit(',"closed":true}'))
    envelope = from_json(
        wrapped_body,
        f"page {_PAGE_SCHEMA}, closed boolean, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_records_if_valid(parsed: Column) -> Column:
        records = coalesce(parsed.page.value, array())
        is_object = parsed.corrupt.isNull() & parsed.closed & parsed.page.isNotNull()
        is_flat = ~exists(records, _may_be_nested) | get_json_object(
            body, "$.value"
        ).rlike(_FLAT_OBJECTS)
        return when(is_object & (size(records) <= PAGE_SIZE) & is_flat, records)

    # Bind the envelope to a lambda variable so it is parsed only once, regardless of how many fields are accessed.
    return when(
        http_status == 200, transform(array(envelope), extract_records_if_valid)[0]
    )


def _may_be_nested(record: Column) -> Column:
    """Check whether a record is null or has a value that looks like nested JSON.

    Spark reads nested values as JSON strings, so the raw body only needs rechecking for these records.
    """
    return record.isNull() | exists(
        map_values(record),
        lambda value: value.isNotNull()
        & (value.startswith("{") | value.startswith("[")),
    )


def quote_json_numbers(body: Column) -> Column:
    """Quote the numeric literals in a JSON body without changing whether the page is valid.

    Spark would otherwise parse numbers as doubles and turn `12345678.90` into `1.23456789E7`.
    """
    return regexp_replace(body, _NEXT_NUMBER, '$1"$2"')
