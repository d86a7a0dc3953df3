"""Tests of query output against hand-computed rows, covering ties, nulls, boundaries and gaps.

All inputs are synthetic, and some are intentionally malformed.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

import pytest

from tests.builders import (
    at,
    body,
    make_fact,
    make_log_entry,
    municipality,
    record,
    make_response,
    make_revision,
    write_inputs,
)
from wattshed.jobs import fetching, incremental, publication
from wattshed.learning import curves
from wattshed.plans import cursors, dashboard, hindsight, history, transition, trends
from wattshed.quality import anomalies, checks, fetches, reconciliation
from wattshed.schemas import (
    ACCEPTED_CODES_TABLE,
    ACCEPTED_REGIONS_TABLE,
    CAPACITY_COLUMNS,
    CAPACITY_FIELDS,
    COUNT_FIELDS,
    EDITIONS_TABLE,
    FACTS_TABLE,
    MAPPING_TABLE,
    MAPPING_COLUMNS,
    RESPONSES_TABLE,
    REVISIONS_TABLE,
    RUN_LOG_TABLE,
    SCHEMAS,
    SEED_FILES_TABLE,
)
from wattshed.sources import fields
from wattshed.streaming import loading, monitors, revisions, validation

LARGE, SMALL, OFFSHORE, ONSHORE, SOLAR = CAPACITY_COLUMNS
JAN, FEB, MAR, APR, MAY = (date(2024, number, 1) for number in range(1, 6))
NEXT_JAN, NEXT_FEB, NEXT_MAR = (date(2025, number, 1) for number in range(1, 4))
UNITS = (0, 1, 0, 2, 30)

EXAMPLES = {}


def register_example(
    query, inputs: dict, expected: list[tuple], variant: str = "", **query_kwargs
) -> None:
    EXAMPLES[f"{query.__name__}{variant}"] = (
        partial(query, **query_kwargs),
        inputs,
        expected,
    )


def mw(thermal, solar) -> tuple:
    return (0, thermal, 0, 0, solar)


def row(code, day, thermal=1, solar=1) -> tuple:
    return make_fact(day and str(day), code, mw(thermal, solar))


def make_api_record(code, day, thermal=1, solar=1) -> dict:
    return record(str(day), code, mw(thermal, solar))


def make_edition(year, code, region="North", danish="By") -> tuple:
    return (date(year, 1, 1), code, "Town", danish, "R", region, None)


def make_enriched_row(code, day, thermal, solar, share, revision_id, names) -> tuple:
    return (
        str(day),
        code,
        *names,
        *mw(thermal, solar),
        *UNITS,
        thermal,
        solar,
        share,
        revision_id,
    )


NORTH_MUNICIPALITIES = [municipality("1"), municipality("2")]
ACCEPTED_VALUE_INPUTS = {
    ACCEPTED_CODES_TABLE: [("1",), ("1",), ("2",)],
    ACCEPTED_REGIONS_TABLE: [("R1", "North", "Nord")],
}

# Data quality checks

register_example(
    checks.check_not_null,
    {
        FACTS_TABLE: [row("1", ""), row(None, None), row("2", JAN), row("2", JAN)],
        MAPPING_TABLE: [
            *NORTH_MUNICIPALITIES,
            municipality("2", None),
            municipality(None),
        ],
    },
    [
        (name, None, None, None, None)
        for name in ("municipalityno", "month", "region_name")
    ]
    + [("region_name", "2024-01-01", "2", "Town 2", None)] * 2,
)
register_example(
    checks.check_accepted_values,
    {
        FACTS_TABLE: [row(code, JAN) for code in ("1", "01", "01", "", None)],
        MAPPING_TABLE: [
            municipality("1"),
            municipality("01"),
            municipality("01", "north"),
        ],
        **ACCEPTED_VALUE_INPUTS,
    },
    [
        ("municipalityno", "01", 4),
        ("municipalityno", "", 1),
        ("region_name", "north", 2),
    ],
)
register_example(
    checks.check_accepted_range,
    {
        FACTS_TABLE: [
            *(
                row("1", JAN, *passing_values)
                for passing_values in [
                    (0, 5),
                    (5, 0),
                    (-0.001, 100),
                    (-9, 1),
                    (None, 1),
                ]
            ),
            row("1", FEB, -1, 5),
            row("3", FEB, 5, -1),
        ],
        MAPPING_TABLE: NORTH_MUNICIPALITIES,
    },
    [("2024-02-01", "1", "North", -1, 5, 125), ("2024-02-01", "3", None, 5, -1, -25)],
)
DUPLICATE_KEY_INPUTS = {
    FACTS_TABLE: [
        row("1", JAN),
        row("1", "2024-01-01T00"),
        row("2", JAN),
        row("3", JAN),
        *[row(None, None)] * 2,
    ],
    MAPPING_TABLE: [
        municipality("1", name="A"),
        municipality("3", name="A"),
        *[municipality("2")] * 2,
    ],
}
register_example(
    checks.check_unique_combination,
    DUPLICATE_KEY_INPUTS,
    [("2", "2024-01-01", 2, 1, 2), (None, None, 2, 2, 0)],
)
register_example(
    checks.check_unique_combination,
    DUPLICATE_KEY_INPUTS,
    [
        ("A", "2024-01-01", 2, 2, 2),
        ("Town 2", "2024-01-01", 2, 1, 2),
        (None, None, 2, 2, 0),
    ],
    " by name",
    key=("municipality_name", "month"),
)
register_example(
    checks.check_unique_combination,
    DUPLICATE_KEY_INPUTS,
    [("1", "North", 2, 2, 1), ("2", "North", 2, 1, 2), (None, None, 2, 2, 0)],
    " by region",
    key=("municipalityno", "region_name"),
)
register_example(
    checks.check_unique_combination,
    DUPLICATE_KEY_INPUTS,
    [(50, 7, 6, 4)],
    " by share",
    key=["renewable_percentage"],
)
register_example(
    checks.check_month_format,
    {
        FACTS_TABLE: [
            *(
                row("1", text)
                for text in ("2024-02-29 x", None, "", "2024-3-1", " 2024-01-01")
            ),
            *(row(code, "2023-02-29") for code in ("1", "1", "2", None)),
        ]
    },
    [(text, "wrong_format", 1, 1) for text in ("", "2024-3-1", " 2024-01-01")]
    + [("2023-02-29", "impossible_date", 4, 2)],
)

# Dashboard. Code 1's January rows aggregate to the maxima (3, 1); its incomplete row is excluded.

NATIONAL_INPUTS = {
    FACTS_TABLE: [
        *[row("1", JAN, 3, 0), row("1", "2024-01-15", 1, 1), row("1", JAN, None, 99)],
        *[
            row("2", JAN, 1, 3),
            row("3", JAN, 2, 2),
            row("4", JAN, 0, 0),
            row("1", MAR, 1, 3),
        ],
    ],
    MAPPING_TABLE: [
        *NORTH_MUNICIPALITIES,
        municipality("2", "South"),
        municipality("4", "West"),
    ],
}
register_example(
    dashboard.report_national_trend,
    NATIONAL_INPUTS,
    [(JAN, 4, 6, 0, 0, 6, 50), (MAR, 1, 1, 0, 0, 3, 75)],
)
register_example(
    dashboard.report_regional_leaderboard,
    NATIONAL_INPUTS,
    [
        (JAN, "North", 2, 4, 4, 50, 1, False),
        (JAN, None, 1, 2, 2, 50, 1, False),
        (JAN, "West", 1, 0, 0, None, 3, False),
        (MAR, "North", 1, 3, 1, 75, 1, True),
    ],
)
register_example(
    dashboard.report_municipality_drilldown,
    NATIONAL_INPUTS,
    [
        ("1", JAN, "Town 1", "North", 3, 0, 0, 1, 25, 50),
        ("2", JAN, "Town 2", "North", 1, 0, 0, 3, 75, 50),
        ("3", JAN, None, None, 2, 0, 0, 2, 50, 50),
        ("4", JAN, "Town 4", "West", 0, 0, 0, 0, None, None),
        ("1", MAR, "Town 1", "North", 1, 0, 0, 3, 75, 75),
    ],
)
register_example(
    dashboard.capacity_rollup,
    {
        FACTS_TABLE: [row("1", JAN, 3, 1), row("3", JAN, 0, 4)],
        MAPPING_TABLE: NORTH_MUNICIPALITIES,
    },
    [
        (JAN, "municipality", "North", "1", 1, 1, 3, 25),
        (JAN, "municipality", None, "3", 1, 4, 0, 100),
        (JAN, "region", "North", None, 1, 1, 3, 25),
        (JAN, "region", None, None, 1, 4, 0, 100),
        (JAN, "nation", None, None, 2, 5, 3, 62.5),
    ],
)
register_example(
    dashboard.latest_capacity_snapshot,
    NATIONAL_INPUTS,
    [
        ("1", MAR, 0, "North", 3, 1, 75, 1),
        ("2", JAN, 2, "North", 3, 1, 75, 1),
        ("3", JAN, 2, None, 2, 2, 50, 3),
        ("4", JAN, 2, "West", 0, 0, None, 4),
    ],
)
register_example(
    dashboard.top_municipalities_per_region,
    {
        FACTS_TABLE: [
            row("9", JAN, 1, 5),
            row("0", JAN, 1, 0),
            *(row(code, JAN) for code in "2 3 4 5 10".split()),
        ]
    },
    [(JAN, None, SOLAR, 1, "9", 5, 0.5)]
    + [
        (JAN, None, SOLAR, rank, code, 1, 0.1)
        for rank, code in enumerate(["10", "2", "3", "4"], 2)
    ],
)

# Transitions and trends

register_example(
    transition.transition_ranking,
    {
        FACTS_TABLE: [
            *[row("1", JAN, 3, 1), row("1", FEB, 1, 1), row("1", MAR, 0, 0)],
            *[
                row("2", JAN, 1, 0),
                row("2", MAY, 3, 1),
                row("3", JAN, 1, 2),
                row("3", FEB, 2, 1),
            ],
            row("4", JAN),
        ]
    },
    [
        ("1", JAN, FEB, 25, 50, 25, 1, False),
        ("2", JAN, MAY, 0, 25, 25, 1, True),
        ("3", JAN, FEB, 66.67, 33.33, -33.34, 3, True),
    ],
)
register_example(
    transition.thermal_retirements,
    {
        FACTS_TABLE: [
            *[
                row("1", JAN, 9, 1),
                row("1", FEB, 5, 2),
                row("1", NEXT_FEB, 9, 3),
                row("1", NEXT_MAR, 0, 4),
            ],
            *[row("2", JAN, 9), row("2", FEB, -1)],
        ]
    },
    [("1", FEB, SMALL, 9, 5, False, 1, 3), ("1", NEXT_MAR, SMALL, 9, 0, True, 3, 4)],
)
register_example(
    transition.renewable_spells,
    {
        FACTS_TABLE: [
            row("1", JAN),
            row("1", MAR, 0),
            row("1", APR, 2),
            row("1", MAY),
            row("1", NEXT_JAN, 0, 0),
        ]
    },
    [
        ("1", 50, JAN, MAR, 2, False),
        ("1", 100, MAR, MAR, 1, False),
        ("1", 50, MAY, MAY, 1, True),
    ],
)
register_example(
    transition.share_band_migration,
    {
        FACTS_TABLE: [
            *[row("1", JAN, 0, 1), row("1", MAY, 5, -1), row("1", NEXT_JAN, 3, 1)],
            *[
                row("2", MAY, 9, 1),
                row("2", NEXT_JAN, 4, 1),
                row("3", MAY),
                row("3", "2026-01-01"),
            ],
        ]
    },
    [(2025, 0, 25, 1, 0.5), (2025, 0, 0, 1, 0.5)],
)
register_example(
    trends.fill_monthly_series,
    {FACTS_TABLE: [row("1", JAN, 1, 2), row("1", MAR, 3, 4), row("2", APR, 5, 6)]},
    [
        *[("1", JAN, JAN, 0, 2, 1), ("1", FEB, JAN, 1, 2, 1)],
        *[("1", MAR, MAR, 0, 4, 3), ("1", APR, MAR, 1, 4, 3), ("2", APR, APR, 0, 6, 5)],
    ],
)
register_example(
    trends.regional_year_over_year,
    {
        FACTS_TABLE: [
            row("9", day, 1, solar)
            for day, solar in [(JAN, 0), (FEB, 2), (NEXT_JAN, 4), (NEXT_FEB, 6)]
        ]
    },
    [
        (None, JAN, 0, None, None, 0, 1),
        (None, FEB, 2, None, None, 1, 2),
        (None, NEXT_JAN, 4, 0, None, 3, 2),
        (None, NEXT_FEB, 6, 2, 3, 5, 2),
    ],
)
register_example(
    trends.unit_size_trend,
    {
        FACTS_TABLE: [
            make_fact(str(JAN), "1", (5, 0, None, None, 6), (0, 1, 1, 1, None)),
            make_fact(str(JAN), "1", (5, 0, None, None, None), (0, 1, 1, 1, 3)),
            make_fact(str(JAN), "2", (0, 0, 0, 0, 4), (0, 0, 0, 0, 1)),
        ],
        MAPPING_TABLE: NORTH_MUNICIPALITIES,
    },
    [("North", JAN, SOLAR, 2, 10, 4, 2.5)],
)
register_example(
    trends.capacity_additions_by_source,
    {
        FACTS_TABLE: [
            row("1", JAN, 9, 1),
            row("1", NEXT_JAN, 4, 3),
            row("1", NEXT_FEB, 6, 4),
        ],
        MAPPING_TABLE: NORTH_MUNICIPALITIES,
    },
    [("North", 2025, SMALL, 2, 5, 1), ("North", 2025, SOLAR, 3, 0, 1)]
    + [("North", 2025, name, 0, 0, 0) for name in (LARGE, OFFSHORE, ONSHORE)],
)
register_example(
    curves.project_share_2030,
    {
        FACTS_TABLE: [
            row(code, date(2024, month + 1, 1), 100 - step * month, step * month)
            for code, step, num_months in [("1", 1, 12), ("2", 2, 12), ("3", 1, 11)]
            for month in range(num_months)
        ]
    },
    [("1", 12, 12, 72, False), ("2", 12, 24, 100, True)],
)
register_example(
    hindsight.national_share_drivers,
    {
        FACTS_TABLE: [
            *[
                row("1", JAN, 5, 1),
                row("2", JAN, 1, 1),
                row("1", NEXT_JAN, 5, 3),
                row("3", NEXT_JAN, 0, 2),
            ],
            *[row("1", FEB, 0, 0), row("1", NEXT_FEB)],
        ]
    },
    [
        (NEXT_JAN, "1", "both", 2, 0, 15, 0),
        (NEXT_JAN, "2", "earlier", -1, -1, -7.5, 2.5),
        (NEXT_JAN, "3", "later", 2, 0, 15, 0),
    ],
)
register_example(
    anomalies.reporting_gaps,
    {
        FACTS_TABLE: [
            row("1", JAN),
            row("1", APR, None),
            row("2", MAY),
            row(None, NEXT_JAN),
        ]
    },
    [("1", FEB, MAR, 2, False), ("1", MAY, MAY, 1, True)],
)
register_example(
    anomalies.detect_capacity_spikes,
    {
        FACTS_TABLE: [
            row(code, day, 0, solar)
            for code, april_solar in {
                "above": 17,
                "at top": 16,
                "at bottom": 1,
                "below": 0.9,
            }.items()
            for day, solar in zip(
                [JAN, FEB, APR, MAY, NEXT_JAN], [4, 99, april_solar, 4, 4]
            )
        ]
    },
    [("above", APR, SOLAR, 17, 4), ("below", APR, SOLAR, 0.9, 4)],
)

# History. Revision 3 beats 2 on the ID tie-breaker; revision 1 is published first but received last.

REVISION_FEED = [
    make_revision(2, "2024-03-01", row("1", JAN, 0, 100)),
    *[make_revision(3, "2024-03-01", row("1", JAN, 0, 106), received="2024-03-02")] * 2,
    make_revision(1, "2024-02-01", row("1", JAN, 0, 1), received="2024-04-01"),
    make_revision(4, "2024-03-01", row(None, JAN)),
]
register_example(
    history.revision_history,
    {REVISIONS_TABLE: REVISION_FEED},
    [
        ("1", JAN, 1, 1, at("2024-02-01"), at("2024-03-01"), 1, None),
        ("1", JAN, 2, 3, at("2024-03-01"), None, 106, 1),
    ],
)
register_example(
    hindsight.figures_as_known_at,
    {
        FACTS_TABLE: [
            row("1", JAN),
            *[row(None, JAN)] * 2,
            row("2", FEB),
            row("2", "never"),
        ],
        REVISIONS_TABLE: [
            *REVISION_FEED,
            make_revision(5, "2024-02-01", row("2", MAY)),
        ],
        RUN_LOG_TABLE: [
            make_log_entry("2024-03-01", "2024-01-01"),
            make_log_entry("2024-03-02", "2024-02-01"),
        ],
    },
    [(*row("1", JAN, 0, 100), 2), (*row("2", MAY), 5), *[(*row(None, JAN), None)] * 2],
    instant=at("2024-03-01"),
)
REGION_CHANGES = [
    *[
        make_edition(2020, "1"),
        make_edition(2021, "1"),
        make_edition(2021, "1", None),
        make_edition(2023, "1"),
    ],
    *[make_edition(2022, None), make_edition(2024, "1", "South")],
]
register_example(
    history.dimension_history,
    {EDITIONS_TABLE: REGION_CHANGES},
    [
        (*make_edition(2020, "1")[1:], date(2020, 1, 1), date(2022, 1, 1), 1),
        (*make_edition(2023, "1")[1:], date(2023, 1, 1), JAN, 2),
        (*make_edition(2024, "1", "South")[1:], JAN, None, 3),
    ],
)
register_example(
    history.enrich_as_of_month,
    {
        EDITIONS_TABLE: REGION_CHANGES,
        FACTS_TABLE: [
            row("1", day, None)
            for day in ("2019-12-31", "2021-12-31", "2022-05-01", JAN)
        ],
    },
    [
        ("2019-12-31", "1", None, None, None, None, 1),
        ("2021-12-31", "1", date(2021, 1, 1), "Town", "North", None, 1),
        ("2022-05-01", "1", date(2022, 1, 1), None, None, None, 1),
        ("2024-01-01", "1", JAN, "Town", "South", None, 1),
    ],
)
RENUMBERED_CODE_INPUTS = {
    EDITIONS_TABLE: [
        *[
            make_edition(2020, "9", danish="Ås"),
            make_edition(2021, "20", danish=" åS "),
            make_edition(2022, "20", danish="B"),
        ],
        *[
            make_edition(2023, "100", danish="b"),
            make_edition(2020, "5", danish=""),
            make_edition(2020, "6", danish=" "),
        ],
    ],
    FACTS_TABLE: [
        row("9", JAN, 3, 1),
        row("9", FEB, 3, 1),
        row("20", FEB),
        row("7", JAN),
    ],
}
register_example(
    history.link_renumbered_codes,
    RENUMBERED_CODE_INPUTS,
    [(code, "100", 3, 3) for code in ("9", "20", "100")]
    + [("5", "5", 1, 0), ("6", "6", 1, 0)],
)
register_example(
    history.lineage_capacity_history,
    RENUMBERED_CODE_INPUTS,
    [
        ("100", JAN, "9", 1, 3, 25),
        ("100", FEB, "20", 1, 1, 50),
        ("7", JAN, "7", 1, 1, 50),
    ],
)
register_example(
    cursors.run_log_health,
    {
        RUN_LOG_TABLE: [
            *[make_log_entry("2024-01-31 23:00", "2024-01-01")] * 2,
            *[
                make_log_entry("2024-04-01", None),
                make_log_entry("2024-04-02", "2023-12-01"),
            ],
            make_log_entry("2026-10-05 09:00", None, job="punctual"),
        ]
    },
    [
        ("capacity_pipeline", 3, 3, at("2024-04-02"), 2, 1, True),
        ("punctual", 1, 1, at("2026-10-05 09:00"), 0, 0, False),
    ],
)
register_example(
    publication.repair_and_publish,
    {
        FACTS_TABLE: [
            *[row("1", JAN), row("1", FEB, 3, 1), row("1", FEB, None, 9)],
            *[row("2", JAN), row("2", FEB, 5, -1), row("2", FEB), row("3", JAN)],
        ],
        REVISIONS_TABLE: REVISION_FEED,
        MAPPING_TABLE: [
            municipality("1"),
            municipality("2", "Nowhere"),
            municipality("3"),
        ],
        SEED_FILES_TABLE: [
            (1, "seed.csv", f"{','.join(MAPPING_COLUMNS)}\n2,New,Ny,R1,North,Nord\n")
        ],
        **ACCEPTED_VALUE_INPUTS,
    },
    [
        make_enriched_row(
            "1", JAN, 0, 106, 100, 3, ("Town 1", "By 1", "North", "Region North")
        ),
        make_enriched_row(
            "1", FEB, 3, 1, 25, None, ("Town 1", "By 1", "North", "Region North")
        ),
        make_enriched_row("2", JAN, 1, 1, 50, None, ("New", "Ny", "North", "Nord")),
    ],
)

# Fetches. Offset 0 is retried and delivered twice, offset 2 fails, and offset 4 has already-processed months.

LANDED_INPUTS = {
    RESPONSES_TABLE: [
        make_response(1, "cut off", when="2024-04-05 09:00"),
        make_response(
            2,
            body(make_api_record(1, MAR, 5), make_api_record("1", MAR), total=9),
            when="2024-04-05 09:01",
        ),
        make_response(
            3, body(make_api_record("2", MAR), total=99), when="2024-04-05 09:02"
        ),
        make_response(
            4,
            body(make_api_record("9", MAY)),
            status=500,
            offset=2,
            when="2024-04-05 09:14:59",
        ),
        make_response(
            5,
            body(make_api_record("2", JAN), make_api_record("2", FEB), total=8),
            offset=4,
            when="2024-04-05 09:15",
        ),
        make_response(
            6,
            body(make_api_record("2", FEB, 7), {"Month": "soon"}),
            offset=5,
            when="2024-04-05 09:16",
        ),
        make_response(7, None, status=None, fetch_id=2, when="2024-03-31 00:00"),
    ],
    RUN_LOG_TABLE: [make_log_entry("2024-03-31 00:00", "2024-02-01")],
    FACTS_TABLE: [row("1", MAR), row("1", MAR, 2), row("2", JAN, 2), row("3", JAN)],
    **ACCEPTED_VALUE_INPUTS,
}
register_example(
    fetches.extract_profile,
    LANDED_INPUTS,
    [(1, 7, 2, "2024-01-01", "soon", FEB, 3, MAR), (2, 0, 0, None, None, JAN, 0, None)],
)
register_example(
    fetches.audit_fetch_completeness,
    LANDED_INPUTS,
    [(1, 6, 4, 1, 6, 9, 4, False), (2, 1, 1, 1, 0, None, None, False)],
)
register_example(fetches.missing_record_ranges, LANDED_INPUTS, [(1, 2, 2), (1, 7, 2)])
register_example(
    fetching.fetch_new_records,
    LANDED_INPUTS,
    [
        *[(1, 0, 2, 2, 2, MAR, False), (1, 2, None, 1, 0, None, False)],
        *[(1, 4, 5, 1, 0, None, True), (2, 0, None, 1, 0, None, False)],
    ],
)
register_example(
    incremental.increment_size,
    LANDED_INPUTS | {RUN_LOG_TABLE: [make_log_entry("2024-03-31", "0001-01-01")]},
    [(date.min, 7, 6, MAR)],
)
register_example(
    fetches.coercion_loss_report,
    {
        RESPONSES_TABLE: [
            make_response(
                1,
                body(
                    *(
                        record("m", "1", [x] * 5, [x] * 5)
                        for x in (None, " 1e3 ", -1.5, "1,5", True)
                    )
                ),
            )
        ]
    },
    [
        (1, name, 1, 2, 2, 1, int(name in COUNT_FIELDS))
        for name in CAPACITY_FIELDS + COUNT_FIELDS
    ],
)
register_example(
    fields.schema_drift,
    {
        RESPONSES_TABLE: [
            make_response(
                1, body({"same": 1, "gone": 1, "kind": 1}), when="2024-01-01 23:59"
            ),
            make_response(2, body(), when="2024-02-01"),
            make_response(
                3,
                body({"same": 1.5, "gone": None, "kind": "1"}, {"kind": 1, "Same": []}),
                when="2024-03-01",
            ),
        ]
    },
    [
        (MAR, "gone", "removed", "number", None),
        (MAR, "kind", "changed", "number", "number,string"),
        (MAR, "Same", "added", None, "array"),
    ],
)
register_example(
    reconciliation.reconcile_source_with_table,
    LANDED_INPUTS,
    [(JAN, 0, 1, 0, 1), (FEB, 0, 0, 1, 0), (MAR, 1, 0, 1, 0)],
)
register_example(
    reconciliation.rows_missed_by_cursor,
    LANDED_INPUTS,
    [("2", FEB, 2, at("2024-04-05 09:15"), 64)],
)
MALFORMED_KEY_INPUTS = {
    FACTS_TABLE: [
        row("1", JAN),
        row(" 01", FEB),
        row(" 01", "9999-99-99"),
        row("002", None),
        row(None, JAN),
    ],
    MAPPING_TABLE: [*NORTH_MUNICIPALITIES, municipality("02")],
    **ACCEPTED_VALUE_INPUTS,
}
register_example(
    reconciliation.reconcile_code_lists,
    MALFORMED_KEY_INPUTS,
    [
        (" 01", 2, 0, False, FEB),
        ("002", 1, 0, False, None),
        ("2", 0, 1, True, None),
        ("02", 0, 1, False, None),
    ],
)
register_example(
    reconciliation.suggest_code_corrections, MALFORMED_KEY_INPUTS, [(" 01", "1", 2)]
)

# Streaming

register_example(
    loading.stream_incremental_load,
    LANDED_INPUTS | {FACTS_TABLE: [row("2", MAR)]},
    [(MAR, *row("1", MAR, 5))],
)
register_example(
    monitors.stream_fetch_failure_alerts,
    LANDED_INPUTS,
    [
        (at("2024-03-31"), 1, 1, 0, True),
        (at("2024-04-05 09:00"), 4, 2, 3, True),
        (at("2024-04-05 09:15"), 2, 0, 4, False),
    ],
)
register_example(
    monitors.stream_month_readiness,
    LANDED_INPUTS,
    [(day, 1, at("2024-04-05 09:15"), None) for day in (JAN, FEB)]
    + [(MAR, 2, at("2024-04-05 09:01"), at("2024-04-05 09:02"))],
)
register_example(
    revisions.stream_upsert_revisions,
    {REVISIONS_TABLE: REVISION_FEED},
    [(JAN, 3, at("2024-03-01"), *row("1", JAN, 0, 106))],
)
register_example(
    revisions.stream_regional_totals,
    {
        FACTS_TABLE: [row("1", JAN, 50, 50), row("2", JAN, 1, 4), row("2", JAN, 2, 3)],
        REVISIONS_TABLE: [
            *REVISION_FEED,
            make_revision(9, "2024-09-01", row("2", JAN, None)),
        ],
        MAPPING_TABLE: NORTH_MUNICIPALITIES,
    },
    [("North", JAN, 2, 1, 110, 2)],
)
register_example(
    revisions.stream_restatement_alerts,
    {
        REVISIONS_TABLE: [
            *REVISION_FEED,
            *(
                make_revision(n, f"2024-0{n}-01", row("2", JAN, 0, 75 + 5 * n))
                for n in (5, 6)
            ),
        ]
    },
    [(3, "1", JAN, 2, 100, 106)],
)
register_example(
    validation.stream_enrich_and_validate,
    {
        REVISIONS_TABLE: [
            *[make_revision(1, "2024-02-01", row("1", JAN, 0))] * 2,
            make_revision(2, "2024-02-01", row(None, None, None)),
            make_revision(3, "2024-02-01", row("3", JAN, -1, 5)),
        ],
        MAPPING_TABLE: [*NORTH_MUNICIPALITIES, municipality("3", "north")],
        **ACCEPTED_VALUE_INPUTS,
    },
    [
        (1, "2024-01-01", "1", "North", 100, [], "published"),
        (
            2,
            None,
            None,
            None,
            0,
            ["code_null", "month_null", "region_null"],
            "quarantine",
        ),
        (
            *(3, "2024-01-01", "3", "north", 125),
            ["code_not_accepted", "region_not_accepted", "share_out_of_range"],
            "quarantine",
        ),
    ],
)


def to_multiset(rows) -> Counter:
    return Counter(
        tuple(tuple(x) if isinstance(x, list) else x for x in values) for values in rows
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Return a future per selected example, run concurrently since query planning dominates runtime."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_query_returns_the_worked_rows"
    ]

    def run_example(name: str, tmp_dir) -> list:
        query, inputs, _ = EXAMPLES[name]
        data_dir = write_inputs(tmp_dir, dict.fromkeys(SCHEMAS, ()) | inputs)
        return [
            result_row.values()
            for result_row in query(spark, data_dir).toArrow().to_pylist()
        ]

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp("worked"))
            for name in selected_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_the_worked_rows(results, name):
    assert to_multiset(results[name].result()) == to_multiset(EXAMPLES[name][2])
