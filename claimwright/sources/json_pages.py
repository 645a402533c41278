"""Arrow UDFs for parsing JSON pages.

This is the only place where claims data passes through Python. Spark's ``from_json`` reformats numbers
(75.50 becomes 75.5, and long ones lose precision) and accepts text after the closing bracket, whereas
the raw tables must preserve the source values and malformed pages must be detected.
"""

import json
import re
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from claimwright.session import set_default_conf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 21

_TEXT_OR_NULL = {str, type(None)}
_JSON_TYPES = {
    list: "array",
    bool: "boolean",
    float: "number",
    tuple: "object",
    str: "string",
}
_SEPARATORS = re.compile(r"[ \t\r\n,:]*")


def _reject_json_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _parse_records(body: str | None) -> list[dict] | None:
    """Parse a page, keeping numbers as strings. Return None unless it is a JSON array of objects."""
    try:
        page = json.loads(
            body or "",
            parse_int=str,
            parse_float=str,
            parse_constant=_reject_json_constant,
        )
    except (ValueError, RecursionError):
        return None
    return page if isinstance(page, list) and set(map(type, page)) <= {dict} else None


def count_records(body: str | None) -> int | None:
    """Return the number of records in a page, or None if it is malformed."""
    records = _parse_records(body)
    return None if records is None else len(records)


def _summarize_page(body: str | None) -> tuple[int, list[str]] | None:
    records = _parse_records(body)
    return (
        None
        if records is None
        else (len(records), list(dict.fromkeys(chain.from_iterable(records))))
    )


def _iter_raw_items(json_text: str) -> Iterator[str | None]:
    """Yield the items of a valid JSON array or object: strings and nulls decoded, the rest as raw JSON."""
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)
    start = _SEPARATORS.match(json_text, 1).end()
    while json_text[start] not in "]}":
        value, end = decoder.raw_decode(json_text, start)
        yield value if type(value) in _TEXT_OR_NULL else json_text[start:end]
        start = _SEPARATORS.match(json_text, end).end()


def _extract_values(
    columns: Sequence[str], body: str | None
) -> list[list[str | None]] | None:
    records = _parse_records(body)
    if records is None:
        return None
    keys = set(chain.from_iterable(records))
    key_by_column = {key.lower(): key for key in keys}
    selected_keys = [key_by_column.get(column) for column in columns]
    rows = [list(map(record.get, selected_keys)) for record in records]
    if (
        len(key_by_column) == len(keys)
        and set(map(type, chain.from_iterable(rows))) <= _TEXT_OR_NULL
    ):
        return rows
    # Slow path: keys that differ only in case need the member order, and nested values need their raw JSON.
    members = (
        batched(_iter_raw_items(record), 2) for record in _iter_raw_items(body.strip())
    )
    normalized_records = (
        {key.lower(): value for key, value in pairs} for pairs in members
    )
    return [list(map(record.get, columns)) for record in normalized_records]


def _infer_value_types(body: str) -> list[tuple[str, str]]:
    records = json.loads(body, parse_int=float, object_pairs_hook=tuple)
    key_types = {
        (key, type(value))
        for key, value in chain.from_iterable(records)
        if value is not None
    }
    return sorted((key, _JSON_TYPES[value_type]) for key, value_type in key_types)


def _replace_lone_surrogates(value):
    """Replace lone surrogates, which JSON can escape but UTF-8 cannot encode."""
    if isinstance(value, str):
        return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return (
        type(value)(map(_replace_lone_surrogates, value))
        if isinstance(value, list | tuple)
        else value
    )


def limit_arrow_batch_size(pages: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 2 MB unless a limit is already set, and return ``pages``.

    Spark would otherwise send thousands of pages per batch, and Python workers never release allocated memory.
    """
    set_default_conf(pages.sparkSession, BATCH_BYTES_SETTING, _BATCH_BYTES)
    return pages


def _per_page(decode: Callable, result_type: pa.DataType, body: str) -> Column:
    def decode_pages(bodies: pa.Array) -> pa.Array:
        # Split large batches: as Python objects, pages use several times the memory of their JSON text.
        if (midpoint := len(bodies) // 2) and bodies.nbytes > _BATCH_BYTES:
            return pa.concat_arrays(
                [decode_pages(bodies[:midpoint]), decode_pages(bodies[midpoint:])]
            )
        decoded = [decode(page.as_py()) for page in bodies]
        try:
            return pa.array(decoded, result_type)
        except UnicodeEncodeError:
            return pa.array(_replace_lone_surrogates(decoded), result_type)

    return F.arrow_udf(decode_pages, from_arrow_type(result_type))(
        F.try_validate_utf8(body)
    )


def page_summary(body: str) -> Column:
    """Return a page's ``record_count`` and ``keys`` in order of first appearance, or null if it is malformed."""
    return _per_page(
        _summarize_page,
        pa.struct({"record_count": pa.int64(), "keys": pa.list_(pa.string())}),
        body,
    )


def page_values(body: str, columns: Sequence[str]) -> Column:
    """Extract the lowercase ``columns`` from each record as strings, or return null if the page is malformed.

    Keys are matched case-insensitively. For duplicate keys, the last value is used.
    """
    return _per_page(
        partial(_extract_values, list(columns)), pa.list_(pa.list_(pa.string())), body
    )


def page_value_types(body: str) -> Column:
    """Return the distinct (``key``, ``json_type``) pairs for the non-null values of a well-formed page."""
    return _per_page(
        _infer_value_types,
        pa.list_(pa.struct({"key": pa.string(), "json_type": pa.string()})),
        body,
    )
