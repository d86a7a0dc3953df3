"""Tests for building the municipality dimension from CSV seeds and HTML pages (all synthetic)."""

import csv
import html
import io
import random
from collections import Counter
from pathlib import Path

import pytest

from tests.builders import row_multiset, make_df, municipality, get_query_plan
from wattshed.jobs import dimension
from wattshed.schemas import (
    ACCEPTED_REGIONS_TABLE,
    MAPPING_TABLE,
    MAPPING_COLUMNS,
    PAGES_TABLE,
    SEED_FILES_TABLE,
)
from wattshed.sources.html_tables import (
    html_table_cells,
    register_html_function,
    table_grid,
)
from wattshed.sources.inputs import read_input
from wattshed.sources.seed_csv import read_seed_files, parse_seed_records

SEED_HEADER = ",".join(MAPPING_COLUMNS)
LIST_HEADER = ["Code", "Municipality", "Danish name", "Region"]


def make_seed_files(spark, *texts):
    return make_df(
        spark, SEED_FILES_TABLE, [(i, f"{i}.csv", text) for i, text in enumerate(texts)]
    )


def make_list_page(rows) -> str:
    html_rows = (
        "".join(f"<td>{html.escape(text or '')}" for text in row) for row in rows
    )
    return f"<table class='sortable wikitable'><tr>{'<tr>'.join(html_rows)}</table>"


def test_seed_parsing_matches_stdlib_csv_reader(spark):
    rng = random.Random(5)
    raw_fields = [
        "",
        " a ",
        "007",
        "Ærø",
        '""',
        '"a,b"',
        '"a""b"',
        '"1\r\n\n2"',
        '""""',
        'a"b',
        "\\",
    ]
    texts = ["", SEED_HEADER, f"\N{BYTE ORDER MARK}\r\n{SEED_HEADER}\n \n"]
    for _ in range(25):
        field_counts = rng.choices([0, 1, 5, 6, 6, 6, 7], k=6)
        lines = [
            ",".join(rng.choices(raw_fields, k=field_count))
            for field_count in field_counts
        ]
        texts.append(rng.choice(["\n", "\r\n"]).join([SEED_HEADER, *lines]))
    texts.append(f'{SEED_HEADER}\n1,"' + 'long, ""quoted""\n' * 20_000 + '",3,4,5,6')

    csv.field_size_limit(10**7)
    expected = Counter()
    for file_id, text in enumerate(texts):
        reader = csv.reader(
            io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
        )
        for row_no, fields in enumerate([fields for fields in reader if fields][1:], 1):
            values = (
                [field or None for field in fields] if len(fields) == 6 else [None] * 6
            )
            expected[(file_id, row_no, len(fields), len(fields) == 6, *values)] += 1
    assert (
        row_multiset(parse_seed_records(make_seed_files(spark, *texts)).drop("record"))
        == expected
    )


def test_seed_export_and_load_round_trip(spark, warehouse):
    rows = [
        ("007", ' Dal, "the old" ', "Øst\\", None, "two\nlines", "#1"),
        ("#8", "a\r\nb", "null", "\\N", '"', "'"),
        MAPPING_COLUMNS,
        (None,) * 6,
    ]
    seed = dimension.export_seed(
        warehouse, make_df(spark, MAPPING_TABLE, rows).coalesce(1)
    )
    assert row_multiset(seed.rows) == Counter(rows)
    dimension.load_seed(warehouse, read_seed_files(spark, seed.location))
    assert row_multiset(warehouse.read(MAPPING_TABLE)) == Counter(rows)
    (csv_path,) = Path(seed.location.removeprefix("file:")).glob("*.csv")
    assert csv_path.read_text(encoding="utf-8").startswith(f"{SEED_HEADER}\n007,")


def test_load_seed_overwrites_mapping_and_quarantines_malformed_records(
    spark, warehouse
):
    warehouse.store(MAPPING_TABLE, make_df(spark, MAPPING_TABLE, [municipality("1")]))
    dimension.load_seed(
        warehouse, make_seed_files(spark, f"{SEED_HEADER}\n02,a,b,c,d,\n3,too,short")
    )
    assert row_multiset(warehouse.read(MAPPING_TABLE)) == {
        ("02", "a", "b", "c", "d", None): 1
    }
    assert row_multiset(warehouse.read(dimension.QUARANTINED_SEED_RECORDS)) == {
        (0, 2, 3, "3,too,short", "wrong_field_count"): 1
    }


def test_merge_seed_is_idempotent(spark, warehouse):
    warehouse.store(
        MAPPING_TABLE,
        make_df(spark, MAPPING_TABLE, [municipality("1"), municipality("2")]),
    )
    files_df = make_seed_files(
        spark,
        f"{SEED_HEADER}\n2,old,,,,\n3,a,,,,\n,a,,,,\nx",
        f"{SEED_HEADER}\n2,new,,,,",
    )
    changes_df = dimension.merge_seed(warehouse, files_df)
    merged_rows = row_multiset(warehouse.read(MAPPING_TABLE))
    assert row_multiset(
        changes_df["municipality_name", "change_kind", "previous_region_name"]
    ) == {
        ("Town 1", "retained", "North"): 1,
        ("new", "updated", "North"): 1,
        ("a", "inserted", None): 1,
    }
    quarantined_df = warehouse.read(dimension.QUARANTINED_SEED_RECORDS).select("reason")
    assert row_multiset(quarantined_df) == {("no_code",): 1, ("wrong_field_count",): 1}

    rerun_changes_df = dimension.merge_seed(warehouse, files_df)
    assert row_multiset(rerun_changes_df.select("change_kind")) == {
        ("retained",): 1,
        ("unchanged",): 2,
    }
    assert row_multiset(warehouse.read(MAPPING_TABLE)) == merged_rows


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ("<TR><TH>A<TH>B<TR><TD>1<TD>2<TD>beyond", [["A", "B"], ["1", "2"]]),
        ("<tr><th>A<th><tr><td> <tr></tr>", [["A", None], [None, None], [None, None]]),
        ("<caption>x</caption><thead><th>A</thead>y<tbody><td>1</td>z", [["A"], ["1"]]),
        (
            "<tr><td>\n <b>K&oslash;ge</b>&nbsp; by<!-- <td> --><sup>[1]</sup>",
            [["Køge by[1]"]],
        ),
        ("<tr><td>a <table><tr><td>b</td></tr></table> c<td>d", [["a b c", "d"]]),
        (
            "<tr><th colspan=2>A<th>B<tr><td>1<td rowspan=3 colspan=2>2<tr><td>3<tr><tr><td>4",
            [
                list("AAB"),
                list("122"),
                list("322"),
                [None, "2", "2"],
                ["4", None, None],
            ],
        ),
        (
            "<tr><td rowspan=0>a<td colspan=x>b<tr><td rowspan=9>c",
            [["a", "b"], ["a", "c"]],
        ),
        (
            "<caption><table><td>x</table></caption><tr><td>a</td><table><tr><td>next",
            [["a"]],
        ),
        ("<tr><td/>x<td/><td>y", [["x", None, "y"]]),
        ("", []),
    ],
)
def test_table_grid(rows, expected):
    non_matching_html = (
        "<!-- <table class=wikitable><tr><td>no --><table class=wikitable-legend><tr><td>no</table>"
        "<script>'<table class=wikitable><tr><td>no'</script>"
    )
    page = f"{non_matching_html}<table class=wikitable>{rows}</table><table class=wikitable><tr><td>later"
    assert table_grid(page, "wikitable") == expected
    assert table_grid(non_matching_html, "wikitable") is None


def test_table_grid_expands_large_colspan_and_rowspan():
    table_tag = "<table class=wikitable>"
    wide_table = f"{table_tag}<tr><th colspan=1200>A<th>B<tr><td colspan={'9' * 5000}>x"
    assert table_grid(wide_table, "wikitable") == [["A"] * 1200 + ["B"], ["x"] * 1201]
    long_table = f"{table_tag}<tr><td rowspan=66000>North<td>1" + "<tr><td>1" * 66_000
    assert table_grid(long_table, "wikitable") == [["North", "1"]] * 66_000 + [
        ["1", None]
    ]


def test_sql_function_selects_table_by_any_css_class(spark):
    register_html_function(spark)
    df = spark.sql(
        "SELECT posexplode(html_table_rows(:page, 'sortable'))",
        args={"page": make_list_page([["A"], ["1"]])},
    )
    assert [tuple(row) for row in df.collect()] == [(0, ["A"]), (1, ["1"])]


def test_each_page_is_parsed_once_despite_filter(spark, sample_dir, capsys):
    plan = get_query_plan(dimension.page_listings(spark, sample_dir), capsys)
    assert plan.count("html_table_rows(") == 1


def test_scrape_seed_keeps_last_listing_and_reports_skipped_pages(spark, warehouse):
    html_pages = [
        make_list_page(
            [
                LIST_HEADER,
                ["1", "Old", "Gammel", "North"],
                ["02", "A & <B>", "Æ", "north"],
            ]
        ),
        make_list_page(
            [
                LIST_HEADER[::-1],
                ["x", "x", "x", "1"],
                ["North", None, "New", "1"],
                ["y"],
            ]
        ),
        make_list_page([LIST_HEADER]),
        make_list_page([LIST_HEADER[:3], ["1", "Wrong", "Forkert"]]),
        None,
    ]
    pages_df = make_df(
        spark,
        PAGES_TABLE,
        [(i, f"page-{i}", text) for i, text in enumerate(html_pages)],
    )
    regions_df = make_df(spark, ACCEPTED_REGIONS_TABLE, [("R1", "North", "Nord")])
    assert row_multiset(
        dimension.scrape_seed(warehouse, pages_df, regions_df).rows
    ) == {
        ("1", "New", None, "R1", "North", "Nord"): 1,
        ("02", "A & <B>", "Æ", None, "north", None): 1,
    }
    assert row_multiset(warehouse.read(dimension.SKIPPED_PAGES)) == {
        (3, "page-3", "missing_header"): 1,
        (4, "page-4", "no_table"): 1,
    }


def test_sample_pages_match_python_reference(spark, larger_sample_dir):
    expected_cells, listings_by_code = Counter(), {}
    for page in sorted(read_input(spark, larger_sample_dir, PAGES_TABLE).collect()):
        header, *rows = table_grid(page.html, "wikitable") or [[]]
        for row_no, row in enumerate(rows, 1):
            pairs = enumerate(zip(header, row), 1)
            expected_cells.update(
                (page.page_id, row_no, column_no, *pair) for column_no, pair in pairs
            )
            if set(LIST_HEADER) <= set(header) and (code := row[header.index("Code")]):
                listings_by_code[code] = tuple(
                    row[header.index(name)] for name in LIST_HEADER
                )

    assert row_multiset(html_table_cells(spark, larger_sample_dir)) == expected_cells
    dimension_df = dimension.build_municipality_dimension(spark, larger_sample_dir)
    assert row_multiset(dimension_df.select(*dimension.LIST_HEADERS)) == Counter(
        listings_by_code.values()
    )
