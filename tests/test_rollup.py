"""Tests that the manager rollup gives the same result for pooled and unpooled holdings."""

from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit

from lotledger.operators import holdings, markets
from lotledger.operators.rollup import MANAGER_COLUMNS, roll_up
from lotledger.plans.housing import HousingDataset
from lotledger.workspace import materialize
from tests.support import normalize_rows, read_table_rows, write_table


@pytest.fixture(scope="module")
def wide_dir(dirty_dir, tmp_path_factory) -> str:
    """Copy the dirty tables, reassigning half of the registration rows to three hot IDs with overlapping lots."""
    folder = tmp_path_factory.mktemp("wide")
    for table in ("contacts", "tax_lots", "violations"):
        write_table(folder, table, read_table_rows(dirty_dir, table))
    registrations = read_table_rows(dirty_dir, "registrations")
    for row, hot_id in zip(registrations[::2], cycle([None, "100", "101"])):
        row["registration_id"] = hot_id
    write_table(folder, "registrations", registrations)
    return str(folder)


def test_pooled_rollup_matches_unpooled_rollup_per_market(spark, wide_dir):
    dataset = HousingDataset(spark, wide_dir)
    market_keys = holdings.MarketKeys(contacts=["role"], targets=markets.RANGE_COLUMNS)
    contacts = markets.with_role(dataset.contacts)
    weights = dataset.weights(
        market_keys,
        targets=markets.get_target_lots_by_range(dataset.lots, [(10, 60), (40, 200)]),
    )
    pooled = holdings.from_contacts_pooled(contacts, weights, market_keys, wide_lots=1)
    unpooled = holdings.from_contacts(contacts, weights, market_keys)
    assert normalize_rows(roll_up(pooled, market_keys.names)) == normalize_rows(
        roll_up(unpooled, market_keys.names)
    )


def test_many_null_ids_in_both_feeds_do_not_cause_join_explosion(spark):
    row_count = 100_000
    id_string = col("id").cast("string")
    null_string = lit(None).cast("string")
    df = spark.range(row_count).withColumns(
        {
            **dict.fromkeys(
                ["bbl", "managing_agent", "mailing_address", "phone"], id_string
            ),
            **dict.fromkeys(["registrationid", "landuse"], null_string),
            "row_no": col("id"),
            "zipcode": lit("10021"),
            "unitsres": lit(40.0),
        }
    )
    weights = holdings.compute_registration_weights(
        df, df, df.select("bbl", lit(2).alias("violation_count"))
    )
    managers = roll_up(holdings.from_contacts_pooled(df, weights))
    size_counts = managers.groupBy(
        "building_count", "total_units", "violation_total"
    ).count()
    assert size_counts.collect() == [
        (row_count, 40.0 * row_count, 2 * row_count, row_count)
    ]
