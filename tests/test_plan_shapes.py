"""Test the query plan properties that determine whether jobs scale on a cluster."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, when

from lotledger import workspace
from lotledger.operators import deliveries
from lotledger.operators.holdings import compute_registration_weights
from lotledger.operators.markets import compute_weights_as_of
from lotledger.plans import sql
from lotledger.plans.housing import HousingDataset
from tests.support import MANY_PARTITIONS_CONF, get_final_plan, plan_of, get_sample_dir


def get_weights_plan(dataset: HousingDataset, mode: str = "simple") -> str:
    return plan_of(
        compute_registration_weights(
            dataset.registrations, dataset.targets, dataset.violation_counts
        ),
        mode,
    )


def test_ranking_prunes_unused_columns(spark):
    dataset = HousingDataset(spark, get_sample_dir("sf0.001"))
    assert re.findall(
        r"ReadSchema: struct<(.*)>", get_weights_plan(dataset, "formatted")
    ) == [
        "registration_id:string,boro:string,block:string,lot:string",
        "bbl:string,zipcode:string,unitsres:string,landuse:string",
        "bbl:string",
    ]
    totals_df = dataset.managers().select("manager", "violation_total")
    assert "ReadSchema: struct<registrationid:string,agent_name:string>" in plan_of(
        totals_df, "formatted"
    )


def test_lots_are_filtered_before_any_shuffle(spark):
    nodes = get_weights_plan(HousingDataset(spark, get_sample_dir("sf0.001"))).split(
        "+- "
    )
    scan_index = next(
        index
        for index, node in enumerate(nodes)
        if node.startswith("FileScan") and "zipcode" in node
    )
    assert (
        nodes[scan_index - 1].startswith("Filter") and "11209" in nodes[scan_index - 1]
    )


def test_hot_registration_triggers_skew_join(spark, configure):
    configure(MANY_PARTITIONS_CONF)
    dataset = HousingDataset(spark, get_sample_dir("sf0.01"))
    hot_id = when(col("row_no") % 3 == 0, "100001").otherwise(col("registrationid"))
    contacts_df = workspace.materialize(
        dataset.contacts.withColumn("registrationid", hot_id).repartition(8)
    )
    assert "skew=true" in get_final_plan(dataset.managers(contacts=contacts_df))


def make_stub_session(master: str, settings: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_checkpoint_dir_is_required_outside_local_mode():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.resolve_job_dir(cluster_session, "step").startswith(
        "hdfs:///shared/step-"
    )
    assert Path(workspace.get_shared_dir(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_stub_session("yarn", {}))


def test_release_only_accepts_tables_materialized_by_workspace(spark):
    materialized_df = workspace.materialize_as_table(spark.range(3))
    table_dir = Path(materialized_df.inputFiles()[0].removeprefix("file://")).parent
    with pytest.raises(KeyError):
        workspace.release(spark.read.parquet(str(table_dir)))
    assert table_dir.exists()
    workspace.release(materialized_df)
    assert not table_dir.exists()


def test_registrations_are_shuffled_once_and_years_are_exploded_after_all_joins(
    spark, configure
):
    configure(MANY_PARTITIONS_CONF)
    dataset = HousingDataset(spark, get_sample_dir("sf0.001"))
    yearly_plan = plan_of(
        compute_weights_as_of(
            [date(2021, 12, 31)],
            dataset.registrations,
            dataset.targets,
            dataset.violations,
        )
    )
    assert yearly_plan.index("Generate posexplode") < yearly_plan.index("Exchange")
    for plan in (get_weights_plan(dataset), yearly_plan):
        registrations_subplan = plan[
            plan.index("SortMergeJoin") : plan.index("FileScan")
        ]
        assert (registrations_subplan.count("Exchange"), plan.count("Exchange")) == (
            1,
            6,
        )


def test_delivery_records_are_classified_with_one_shuffle_and_no_join(
    spark, monkeypatch
):
    monkeypatch.setattr(deliveries, "materialize", lambda df: df)
    plan = plan_of(HousingDataset(spark, get_sample_dir("sf0.001")).deliveries._records)
    assert plan.count("Exchange") == 1 and "Join" not in plan
