"""Small edge-case input tables with many ties, duplicates, nulls and malformed values.

All data is synthetic, including the deliberately corrupted JSON and CSV.
Capacities are multiples of 0.25 so that floating-point sums are exact in any order.
"""

import csv
import io
import json
import os
import random
from datetime import date, timedelta
from pathlib import Path

from tests.builders import at, make_log_entry, write_inputs, write_table
from wattshed import schemas

SAMPLE_CODES = [
    "100",
    "100",
    "100",
    "101",
    "102",
    "103",
    "104",
    "105",
    "0101",
    "102 ",
    "",
    "n/a",
    None,
]
SAMPLE_REGIONS = ["North", "North", "South", "south", "Østerland", None]
SAMPLE_NAMES = [
    "Ålby",
    " ålby ",
    "Bæk",
    "BÆK",
    'Dal, "the old"',
    "Eng\nØst",
    "Fjord",
    "Holm",
    "",
    None,
]
MALFORMED_MONTHS = [
    None,
    "",
    "2024-3-1",
    "2024-03",
    "2024-02-30",
    " 2024-03-01",
    "2026-13-01T00:00:00",
]
DIRTY_NUMBERS = [
    "12.5",
    " 1 ",
    "1e3",
    "1,5",
    "1d",
    "NaN",
    "",
    "-3.7",
    "+2",
    ".5",
    True,
    [1],
    2.75,
]
INVALID_RESPONSES = [
    (None, None),
    (500, '{"total": 1, "records": [{"Month": "2026-09-01"}]}'),
    (200, None),
    (200, ""),
    (200, "<html>Busy</html>"),
    (200, '{"records": [{"Month": "2026-09-01"}, {"Mon'),
    (200, '{"records": [{"Month": "2026-09-01"}]} trailing'),
    (200, '{"records": null}'),
    (200, '{"Records": []}'),
    (200, '[{"records": []}]'),
]
NUM_BATCHES = 3


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all input tables, splitting responses and revisions into files in arrival order."""
    rng = random.Random(seed)
    facts = [_random_fact(rng) for _ in range(900)]
    write_inputs(
        output_dir,
        {
            schemas.FACTS_TABLE: facts + rng.sample(facts, 60),
            schemas.RUN_LOG_TABLE: _random_run_log(rng),
            schemas.MAPPING_TABLE: [_random_municipality(rng) for _ in range(12)],
            schemas.EDITIONS_TABLE: _random_editions(rng),
            schemas.SEED_FILES_TABLE: [
                (file_no, f"{file_no}.csv", _random_seed_csv(rng))
                for file_no in range(8)
            ],
            schemas.PAGES_TABLE: [(1, "page-1", None), (2, "page-2", "<p>No table")],
            schemas.ACCEPTED_CODES_TABLE: [
                (code,) for code in ("100", "100", "101", "102", "999")
            ],
            schemas.ACCEPTED_REGIONS_TABLE: [
                ("R1", "North", "Nord"),
                ("R2", "South", "Syd"),
            ],
        },
    )
    _write_batches(output_dir, schemas.RESPONSES_TABLE, _random_responses(rng))
    _write_batches(output_dir, schemas.REVISIONS_TABLE, _random_revisions(rng))


def _write_batches(output_dir: Path, table_name: str, rows: list) -> None:
    batch_size = -(-len(rows) // NUM_BATCHES)
    for batch_id in range(NUM_BATCHES):
        path = output_dir / f"{table_name}.parquet" / f"delivery-{batch_id}.parquet"
        write_table(
            path, table_name, rows[batch_id * batch_size : (batch_id + 1) * batch_size]
        )
        arrival_time = path.stat().st_mtime - 60 + batch_id
        os.utime(path, (arrival_time, arrival_time))


def _random_fact(rng: random.Random, month_offsets: range = range(43)) -> tuple:
    year, month = divmod(rng.choice(month_offsets), 12)
    day = rng.choice(["01T00:00:00"] * 6 + ["01", "15"])
    date_text = f"{2023 + year}-{month + 1:02d}-{day}"
    mw = [rng.choice([0, 0, 0.25, 7, 7, 19.5, 41, 130]) for _ in range(5)]
    mw[rng.randrange(5)] = rng.choice([0, 0, 7, 7, 7, -7, None])
    if rng.random() < 0.05:
        mw = [0] * 5
    units = [rng.choice([0, 1, 1, 5, 40, None]) for _ in range(5)]
    month_text = rng.choice(MALFORMED_MONTHS) if rng.random() < 0.08 else date_text
    return (month_text, rng.choice(SAMPLE_CODES), *mw, *units)


def _random_record(rng: random.Random, month_offsets: range):
    if rng.random() < 0.05:
        return rng.choice(
            [None, 7, '{"Month": "2026-09-01"}', [{"Month": "2026-09-01"}]]
        )
    fields = dict(zip(schemas.RECORD_FIELDS, _random_fact(rng, month_offsets)))
    if rng.random() < 0.4:
        fields[rng.choice(schemas.RECORD_FIELDS[2:])] = rng.choice(DIRTY_NUMBERS)
    if rng.random() < 0.1:
        del fields[rng.choice(schemas.RECORD_FIELDS)]
    if rng.random() < 0.1:
        fields["MunicipalityNo"] = 101
    if rng.random() < 0.15:
        extra_field = rng.choice(["Extra", "extra", "a.b"])
        fields[extra_field] = rng.choice(
            [None, 1, 1.0, 2**70, False, {"a": 1}, [], "x"]
        )
    return fields


def _random_responses(rng: random.Random) -> list[tuple]:
    rows = []
    for fetch_id in range(7):
        start = at(f"2026-{fetch_id + 4:02d}-05 {23 if fetch_id == 2 else 9:02d}:30")
        month_offsets = range(35 + fetch_id, 39 + fetch_id)
        for offset in rng.choices(range(0, 40, 4), k=7):
            responses = rng.sample(INVALID_RESPONSES, rng.choice([0, 0, 1, 2]))
            if fetch_id != 3 or rng.random() < 0.5:
                records = [
                    _random_record(rng, month_offsets) for _ in range(rng.randrange(9))
                ]
                total = rng.choice([30, 30, 33, "50", 60.5, None])
                responses.append(
                    (200, json.dumps({"total": total, "records": records}))
                )
            for status, body in responses:
                fetched_at = start + timedelta(minutes=5 * rng.randrange(12))
                rows.append((len(rows), fetch_id, fetched_at, offset, status, body))
    rows.append(
        (len(rows), 7, at("2026-10-06 09:00"), 0, 200, '{"total": 0, "records": []}')
    )
    rows.append((len(rows), 8, at("2026-10-07 09:00"), 0, 200, '{"records": [{}]}'))
    rows.append((len(rows), 9, at("2026-10-08 09:00"), 0, None, None))
    return rows


def _random_revisions(rng: random.Random) -> list[tuple]:
    start, rows = at("2026-08-01 00:00"), []
    for revision_id in rng.sample(range(1000), 200):
        published_at = start + timedelta(seconds=40 * rng.randrange(12))
        received_at = start + timedelta(seconds=25 * rng.randrange(30))
        rows.append(
            (revision_id, published_at, received_at, *_random_fact(rng, range(40, 45)))
        )
    rows.sort(key=lambda row: (row[2], row[0]))
    return rows + rng.sample(rows, 25)


def _random_run_log(rng: random.Random) -> list[tuple]:
    jobs = ["capacity_pipeline", "Capacity_Pipeline", "meter_load"]
    rows = [
        make_log_entry(
            f"2026-{rng.choice([1, 3, 4, 6]):02d}-{rng.choice(['05 09:30', '30 23:30'])}",
            rng.choice([None, "2026-01-01", "2026-03-01", "2026-04-15"]),
            rng.choice(jobs),
        )
        for _ in range(40)
    ]
    return [
        *rows,
        make_log_entry("2026-07-05 13:00", "2026-06-01"),
        make_log_entry("2026-07-05 13:00", None),
    ]


def _random_municipality(rng: random.Random) -> tuple:
    region = rng.choice(SAMPLE_REGIONS)
    return (
        rng.choice(SAMPLE_CODES),
        rng.choice(SAMPLE_NAMES),
        rng.choice(SAMPLE_NAMES),
        "R1",
        region,
        region,
    )


def _random_editions(rng: random.Random) -> list[tuple]:
    base_rows = [_random_municipality(rng) for _ in range(10)]
    edition_dates = [
        date(2023, 6, 15),
        date(2024, 1, 1),
        date(2024, 7, 2),
        date(2026, 1, 1),
    ]
    return [
        (day, *row)
        for day in edition_dates
        for row in [*rng.sample(base_rows, 8), _random_municipality(rng)]
    ]


def _random_seed_csv(rng: random.Random) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(schemas.MAPPING_COLUMNS)
    for _ in range(rng.randrange(4)):
        writer.writerow(
            [*_random_municipality(rng), "extra"][: rng.choice([6, 6, 6, 6, 0, 5, 7])]
        )
    return rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()
