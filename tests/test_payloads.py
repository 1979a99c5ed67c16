"""Tests comparing JSON payload handling with Python's JSON parser. The malformed payloads are synthetic."""

import json
import re
from collections import Counter
from datetime import datetime

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import is_close
from tickwright.feeds.quotes import parse_quote_files
from tickwright.feeds.responses import truncate_timestamps_to_dates
from tickwright.functions import payloads
from tickwright.schemas import build_coin_schema

INVALID = object()
RECORD_SCHEMA = build_coin_schema(["symbol", "close_price"])

EDGE_CASE_PAYLOADS = [
    '[{"Symbol": "A"}],[{"Symbol": "end of payload", "marker": "end of payload"}]',
    '1, "end of payload"]',
    '[{"Symbol": "A", "Close": 1}] x',
    '[{"Symbol": "A"}]]',
    '[{"Symbol": "A"}],[{"Symbol": "B"}]',
    '{"Symbol": "A"},{"Symbol": "B"}',
    '{"Symbol": "A"}{"Symbol": "B"}',
    '[{"Symbol": "A"},]',
    "[{'Symbol': 'A'}]",
    '[{"Close": NaN}]',
    '[{"Close": "NaN"}, {"Close": "Infinity"}, {"Close": ""}]',
    '[{"Close": 01}]',
    '[{"Close": {"Symbol": "inner"}, "Symbol": "outer"}]',
    '[{"Close": 123456789012345678901234567890}]',
    '[{"Symbol": "A", "Symbol": "B", "Date": "x", "Date": "2024-01-02T03:04:05.6"}]',
    '[{"Date": "2024-01-02T03:04:05.6", "Audit": {"k": 1, "k": 2}}]',
    '[7, {"Symbol": "A", "Symbol": "B", "Date": "2024-01-02T03:04:05.6"}]',
    '[{"Symbol": "raw\ttab"}]',
    '[{"\\u0044ate": "2024-01-02T03:04:05.6", "symbol": "a"}]',
    '["{\\"Symbol\\": \\"A\\", \\"Date\\": \\"2024-01-02T03:04:05.6\\"}"]',
    '[[{"Date": "2024-01-02T03:04:05.6"}], "", null]',
    ' \r\n{"Symbol": "A"} \n',
    "\ufeff[]",
    "[] // done",
    "",
    "null",
]

_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(2**70), 2**70)
    | st.floats(-1e300, 1e300)
    | st.text(max_size=4)
)
_VALUES = st.recursive(
    _SCALARS,
    lambda inner: st.lists(inner, max_size=2) | st.fixed_dictionaries({"Date": inner}),
    max_leaves=3,
)
_DATES = st.datetimes().map(lambda timestamp: timestamp.isoformat()) | _VALUES
_RECORDS = st.fixed_dictionaries(
    {},
    optional={
        "Symbol": st.text(max_size=4),
        "Close": _VALUES,
        "Date": _DATES,
        "x": _VALUES,
    },
)
_VALID_JSON = (
    st.lists(_RECORDS | st.none(), max_size=3)
    | st.lists(_RECORDS | _VALUES, max_size=3)
    | _RECORDS
).map(json.dumps)
_CORRUPTED_JSON = st.builds(
    lambda text, length, suffix: text[:length] + suffix,
    _VALID_JSON,
    st.integers(0, 99),
    st.sampled_from(["", "]", "}", ",1"]),
)
_BATCHES = st.lists(_VALID_JSON | _CORRUPTED_JSON, min_size=60, max_size=60).map(
    lambda texts: texts + EDGE_CASE_PAYLOADS
)

# Run few examples and skip shrinking: each example is a full batch that triggers a Spark job,
# and the assertion message already identifies the failing payload.
few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def strict_loads(text: str) -> object:
    def reject_constant(name: str) -> None:
        raise ValueError(name)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID


def truncate_record_dates(elements: list) -> list:
    """Return the expected collector output for a fetched array, with Date timestamps truncated to dates."""

    def truncate_to_date(value: object) -> str | None:
        if not (
            isinstance(value, str)
            and re.fullmatch(
                r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,6}", value, re.ASCII
            )
        ):
            return None
        try:
            return datetime.fromisoformat(value).date().isoformat()
        except ValueError:
            return None

    return [
        (
            {**e, "Date": truncate_to_date(e["Date"])}
            if isinstance(e, dict) and "Date" in e
            else e
        )
        for e in elements
    ]


def _extract_records(value: object) -> list | None:
    records = [value] if isinstance(value, dict) else value
    return (
        records
        if isinstance(records, list)
        and all(isinstance(e, dict | None) for e in records)
        else None
    )


def _as_record(element: object) -> tuple | None:
    if not isinstance(element, dict):
        return None
    close = element.get("Close")
    return element.get("Symbol"), float(close) if type(close) in (int, float) else None


def _evaluate_expressions(spark, texts: list[str], *expressions) -> list:
    return (
        spark.createDataFrame([(text,) for text in texts], "x string")
        .select("x", *expressions)
        .collect()
    )


@few_examples
@given(_BATCHES)
def test_parsing_matches_strict_parser(spark, texts):
    expressions = [
        payloads.is_json("x"),
        payloads.is_json_array("x"),
        payloads.parse_records("x", RECORD_SCHEMA),
        payloads.parse_array_elements("x", RECORD_SCHEMA),
    ]
    for text, is_json, is_array, records, elements in _evaluate_expressions(
        spark, texts, *expressions
    ):
        value = strict_loads(text)
        expected_records = _extract_records(value)
        assert (is_json, is_array) == (
            value is not INVALID,
            isinstance(value, list),
        ), text
        assert is_close(
            records, expected_records and [_as_record(e) for e in expected_records]
        ), text
        assert is_close(
            elements, [_as_record(e) for e in value] if is_array else None
        ), text


@few_examples
@given(_BATCHES)
def test_timestamp_truncation_preserves_other_fields(spark, texts):
    arrays = [text for text in texts if isinstance(strict_loads(text), list)]
    for text, rewritten in _evaluate_expressions(
        spark, arrays, truncate_timestamps_to_dates("x")
    ):
        assert strict_loads(rewritten) == truncate_record_dates(
            strict_loads(text)
        ), text


@few_examples
@given(_BATCHES)
def test_inferred_field_types_match_strict_parser(spark, texts):
    def infer_type(value: object) -> str | None:
        if type(value) is int:
            return "bigint" if -(2**63) <= value < 2**63 else "double"
        return {
            str: "string",
            float: "double",
            bool: "boolean",
            list: "array",
            dict: "struct",
        }.get(type(value))

    for text, fields in _evaluate_expressions(
        spark, texts, payloads.infer_record_fields("x")
    ):
        records = _extract_records(strict_loads(text)) or []
        expected = [
            (name, infer_type(value))
            for record in records
            for name, value in (record or {}).items()
        ]
        assert Counter(map(tuple, fields or [])) == Counter(expected), text


def test_timestamp_truncation_preserves_numeric_literals(spark):
    record = '{"Close":1e400,"Lots":[-0.50,0.1234567890123456789012345678901234567890123],"Note":"7"}'
    for text, rewritten in _evaluate_expressions(
        spark, [f"[{record}]", f"[1.0E2,{record}]"], truncate_timestamps_to_dates("x")
    ):
        assert rewritten == text


def test_invalid_utf8_decodes_to_null(spark):
    df = spark.createDataFrame(
        [("é".encode(),), (b"\xff",), (b"\xed\xa0\x80",), (None,)], "x binary"
    )
    assert [row[0] for row in df.select(payloads.decode_utf8("x")).collect()] == [
        "é",
        None,
        None,
        None,
    ]


def test_parse_quote_files_preserves_numeric_literals(spark):
    text = r'{"Note": "\"Low\": 1", "Volume" : 29696400.0, "Open":1.2e3, "Close": -0.50, "company": 10.0}'
    quotes_df = parse_quote_files(spark.range(1).select(F.lit(text).alias("file_text")))
    row = quotes_df.select(
        "volume", "open_price", "close_price", "low_price", "company"
    ).first()
    assert tuple(row) == ("29696400.0", "1.2e3", "-0.50", None, "10.0")
