"""Tests for classifying and parsing landed JSON.

All response bodies are synthetic, and the malformed ones are intentional.
"""

import pytest

from tests.builders import row_multiset, body, make_df, get_query_plan, make_response
from wattshed.schemas import RESPONSES_TABLE
from wattshed.sources.fields import (
    count_value_types,
    infer_types,
    build_inferred_table,
    parse_record_maps,
)
from wattshed.sources.inputs import read_input
from wattshed.sources.responses import parse_responses, parse_typed_records

EXPECTED_CLASSIFICATIONS = {
    '{"records": [{"Month": "x"}, {}]}': ("ok", 2),
    ' {\n"other": {"records": 1}, "records" : [ {"a": "\\"records\\": []"} ] } ': (
        "ok",
        1,
    ),
    '{"records": [1, null, "{}", [{}], {"a": 1, "a": 2}]}': ("ok", 1),
    '{"records": null, "records": [{}]}': ("ok", 1),
    '{"records": [{}], "total": {"a": 1, "a": 2}, "end_of_body": 3, "misfit": 1}': (
        "ok",
        1,
    ),
    '{"records": []}': ("empty", 0),
    '{"records": [null, 1]}': ("empty", 0),
    '{"records": "[]"}': ("missing_records", None),
    '{"records": ""}': ("missing_records", None),
    '{"records": {"Month": "x"}}': ("missing_records", None),
    '{"Records": []}': ("missing_records", None),
    '[{"records": []}]': ("missing_records", None),
    "null": ("missing_records", None),
    "12": ("missing_records", None),
    '"text"': ("missing_records", None),
    '{"records": [{"Month": "x"}, {"Mo': ("malformed_json", None),
    '{"records": [{}]} and more': ("malformed_json", None),
    '{"records": [{}]}{"records": []}': ("malformed_json", None),
    '{"records": [{}]}, {"records": []}': ("malformed_json", None),
    '{"records": [{}]}]}': ("malformed_json", None),
    '{"records": [{}]},{"end_of_body":true}]} junk': ("malformed_json", None),
    '{"records": [{},]}': ("malformed_json", None),
    '{"records": [{"a": NaN}]}': ("malformed_json", None),
    '{"records": [{"a": 01}]}': ("malformed_json", None),
    '{"records": [{"a": "raw\ttab"}]}': ("malformed_json", None),
    "{'records': []}": ("malformed_json", None),
    "<html></html>": ("malformed_json", None),
    " ": ("malformed_json", None),
    "": ("malformed_json", None),
    None: ("malformed_json", None),
}


def landed(spark, *bodies):
    return make_df(
        spark,
        RESPONSES_TABLE,
        [make_response(response_id, text) for response_id, text in enumerate(bodies)],
    )


def test_valid_body_requires_single_complete_json_object_with_records(spark):
    parsed_df = parse_responses(landed(spark, *EXPECTED_CLASSIFICATIONS))
    assert {
        row.body: (row.verdict, row.record_count) for row in parsed_df.collect()
    } == EXPECTED_CLASSIFICATIONS


def test_http_status_takes_precedence_over_body(spark):
    rows = [
        make_response(1, body({}), status=502),
        make_response(2, body({}), status=None),
    ]
    parsed_df = parse_responses(make_df(spark, RESPONSES_TABLE, rows)).select(
        "verdict", "record_count"
    )
    assert row_multiset(parsed_df) == {
        ("http_error", None): 1,
        ("no_response", None): 1,
    }


def test_fields_match_case_sensitively_and_preserve_raw_text(spark):
    first = {
        "Month": 202401,
        "MunicipalityNo": 101,
        "CapacityGe100MW": "1e3",
        "Extra": [1],
    }
    second = {
        "month": "2024-01-01",
        "MunicipalityNo": " 0101",
        "NumberSolarPanels": -3.7,
    }
    for records in ([first, second], [first, "no object", second]):
        typed_df = parse_typed_records(landed(spark, body(*records)))
        assert row_multiset(
            typed_df["month", "municipalityno", "capacityge100mw", "numbersolarpanels"]
        ) == {
            ("202401", "101", 1000.0, 0): 1,
            (None, " 0101", None, -3): 1,
        }


def test_unquoted_number_parses_to_same_string_with_or_without_non_object_elements(
    spark,
):
    codes = ["101.0", "1e2", "-0", "1.50"]
    records = ", ".join(f'{{"MunicipalityNo": {code}}}' for code in codes)
    bodies = (
        f'{{"records": [{records}{suffix}]}}' for suffix in ("", ', 5, "{}", null')
    )
    row_counts = row_multiset(
        parse_typed_records(landed(spark, *bodies)).select("position", "municipalityno")
    )
    assert list(row_counts.values()) == [2] * len(codes) and (0, "101.0") in row_counts


def test_each_body_is_parsed_once_even_when_filtered(spark, sample_dir, capsys):
    records_df = parse_typed_records(
        read_input(spark, sample_dir, RESPONSES_TABLE)
    ).filter("month > '2026'")
    plan = get_query_plan(records_df, capsys)
    assert plan.count('concat({"parts":[, body') == 1 and "Python" not in plan


def test_inferred_type_is_widened_to_fit_all_values(spark):
    records = [
        {
            "whole": 1,
            "mixed": 1,
            "huge": 2**63,
            "quoted": 1,
            "flag": True,
            "nothing": None,
        },
        {
            "whole": -(2**63),
            "mixed": 1.0,
            "quoted": "1",
            "nested": {},
            "list": [],
            "Flag": 1,
        },
    ]
    type_counts_df = count_value_types(parse_record_maps(landed(spark, body(*records))))
    inferred_types = infer_types(type_counts_df, "field_name").collect()
    assert {
        row.field_name: (row.inferred_type, row.non_null_values)
        for row in inferred_types
    } == {
        "whole": ("bigint", 2),
        "mixed": ("double", 2),
        "huge": ("double", 1),
        "quoted": ("string", 2),
        "flag": ("boolean", 1),
        "Flag": ("bigint", 1),
        "nothing": ("string", 0),
        "nested": ("struct", 1),
        "list": ("array", 1),
    }


def test_duplicate_json_key_is_counted_once_using_last_value(spark):
    records_df = parse_record_maps(
        landed(spark, '{"records": [{"a": "x", "a": 1}, 5, null]}')
    )
    assert row_multiset(count_value_types(records_df)) == {("a", "bigint", 1): 1}


def test_inferred_table_merges_field_names_case_insensitively(spark):
    records = [
        {"Code": 1, "Size": 1, "A.b c": {"x": 1}},
        {"Code": 2, "SIZE": 2.5, "Size": None},
    ]
    inferred_df = build_inferred_table(
        parse_record_maps(landed(spark, body(*records))), text_columns=["code"]
    )
    assert inferred_df.dtypes == [
        ("a.b c", "string"),
        ("code", "string"),
        ("size", "double"),
    ]
    assert row_multiset(inferred_df) == {('{"x":1}', "1", 1.0): 1, (None, "2", 2.5): 1}


def test_schema_inference_raises_when_records_have_no_fields(spark):
    with pytest.raises(ValueError, match="field names"):
        build_inferred_table(parse_record_maps(landed(spark, body({}))))


def test_inferred_table_has_one_column_per_field_for_wide_records(spark):
    wide_record = {f"field{number}": None for number in range(10_001)}
    assert len(
        build_inferred_table(
            parse_record_maps(landed(spark, body(wide_record)))
        ).columns
    ) == len(wide_record)
