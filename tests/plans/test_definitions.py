"""Tests that every query with an exact result matches its SQL definition."""

import pytest

from feedlens.plans.catalog import QUERIES
from feedlens.plans.definitions import sql_definition
from feedlens.session import BATCH_BYTES_CONF
from tests.comparing import assert_matches_sql_definition

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_definition(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_stored_tables(spark, stored_tables, name):
    assert_matches_sql_definition(
        QUERIES[name], QUERIES[name](spark, stored_tables), stored_tables
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_small_batches_and_non_utc_zone(
    spark, odd_tables, set_conf, name
):
    set_conf(BATCH_BYTES_CONF, "12000")
    # Daylight saving time starts in this time zone on the feed's third day.
    set_conf("spark.sql.session.timeZone", "America/St_Johns")
    assert_matches_sql_definition(
        QUERIES[name], QUERIES[name](spark, odd_tables), odd_tables
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_tables, name):
    result_df = QUERIES[name](spark, empty_tables)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql_definition(QUERIES[name], result_df, empty_tables)
    elif name == "compare_stream_batch_times":
        assert [row.input_rows for row in result_df.collect()] == [0] * 4
    else:
        assert result_df.collect() == []
