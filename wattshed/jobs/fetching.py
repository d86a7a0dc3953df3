"""Monthly incremental fetch: page through the source, newest month first, back to the cursor."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.dates import date_literal, month_date
from wattshed.operators.joins import broadcast_ids_if_small, lookup_join
from wattshed.operators.staging import materialize, staging_area
from wattshed.plans.cursors import read_cursor
from wattshed.schemas import RESPONSES_TABLE, RUN_LOG_TABLE
from wattshed.settings import DEFAULT_RUN_DATE
from wattshed.sinks.warehouse import Warehouse
from wattshed.sources.inputs import read_input, read_input_or_empty
from wattshed.sources.paged import (
    PAGE_KEY,
    ATTEMPT_ORDER,
    RecordedTransport,
    Transport,
    first_usable,
    land_responses,
)
from wattshed.sources.responses import parse_responses


def fetch_increment(
    transport: Transport, cursor_date: date, landing_dir: str
) -> DataFrame:
    """Request each fetch's pages up to its stop page, land the responses, and summarize each page.

    The stop page, flagged ``is_stop``, is the first with a date before the cursor's month.
    Each row has the ``response_id`` of the page's first valid response (null if there was none),
    the number of ``requests`` made, and the count (``new_records``) and ``newest_date`` of its
    records after the cursor.
    """
    batches, attempts = [], []

    def get_page_results() -> DataFrame:
        page_result = F.struct(
            *ATTEMPT_ORDER, "new_records", "newest_date", "reaches_back"
        )
        return (
            _union_all(attempts)
            .groupBy(*PAGE_KEY)
            .agg(first_usable(page_result).alias("answer"))
        )

    def get_stop_offsets() -> DataFrame:
        pages_before_cursor = get_page_results().filter("answer.reaches_back")
        return pages_before_cursor.groupBy("fetch_id").agg(
            F.min("page_offset").alias("stop")
        )

    with staging_area() as stage:
        for batch in transport.waves(
            lambda: broadcast_ids_if_small(stage(get_stop_offsets().select("fetch_id")))
        ):
            batches.append(batch)
            attempts.append(stage(_classify_attempts(batch, cursor_date)))
        pages_with_stop = lookup_join(
            stage(get_page_results()), stage(get_stop_offsets()), ["fetch_id"]
        )
        required_pages = stage(
            pages_with_stop.filter("stop IS NULL OR page_offset <= stop")
        )
        up_to_first_success = F.struct(*ATTEMPT_ORDER) <= F.struct(
            *(f"answer.{name}" for name in ATTEMPT_ORDER)
        )
        required_attempts = stage(
            lookup_join(
                _union_all(attempts).select(*PAGE_KEY, *ATTEMPT_ORDER),
                required_pages,
                PAGE_KEY,
                "inner",
            ).filter(F.isnull("answer") | up_to_first_success)
        )
        response_ids = broadcast_ids_if_small(required_attempts.select("response_id"))
        land_responses(
            _union_all(batches).join(response_ids, "response_id", "left_semi"),
            landing_dir,
        )
        return materialize(
            required_attempts.groupBy(*PAGE_KEY).agg(
                F.expr("max(answer.response_id) AS response_id"),
                F.expr("count(*) AS requests"),
                F.expr("coalesce(max(answer.new_records), 0) AS new_records"),
                F.expr("max(answer.newest_date) AS newest_date"),
                F.expr("bool_or(page_offset <=> stop) AS is_stop"),
            )
        )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _classify_attempts(responses: DataFrame, cursor_date: date) -> DataFrame:
    """Return each attempt's verdict and a summary of its record dates relative to the cursor."""
    dates = F.transform("records.Month", lambda month: month_date(month))
    new_dates = F.filter("dates", lambda day: day > date_literal(cursor_date))
    return (
        parse_responses(responses)
        .withColumn("dates", dates)
        .select(
            *PAGE_KEY,
            *ATTEMPT_ORDER,
            "verdict",
            F.array_size(new_dates).cast("bigint").alias("new_records"),
            F.array_max(new_dates).alias("newest_date"),
            (F.array_min("dates") < date_literal(cursor_date.replace(day=1))).alias(
                "reaches_back"
            ),
        )
    )


def fetch_new_records(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Replay the landed fetches back to the cursor, and return request statistics per page."""
    warehouse = Warehouse.scratch(spark)
    cursor = read_cursor(read_input_or_empty(spark, data_dir, RUN_LOG_TABLE), run_date)
    transport = RecordedTransport(read_input(spark, data_dir, RESPONSES_TABLE))
    pages = fetch_increment(transport, cursor.date, warehouse.folder.location)
    warehouse.store(
        "failed_pages",
        pages.filter("response_id IS NULL").select(*PAGE_KEY, "requests"),
    )
    return pages
