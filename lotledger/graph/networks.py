"""Resolve related name variants, shell companies and officers into ownership networks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, count, lit

from lotledger.functions.text import build_address_key, name_key, phone_key
from lotledger.graph.components import connected_components
from lotledger.operators.relational import join_on
from lotledger.workspace import materialize


def build_office_key() -> Column:
    """Build a match key from a prepared contact's phone and address.

    Return null unless both are present, since a shared mailing address alone does not link managers.
    """
    return concat(phone_key("phone"), build_address_key("mailing_address"))


def manager_networks(contacts: DataFrame) -> DataFrame:
    """Assign each `manager` to a `network` linked transitively by name and office keys, with its size as `members`."""
    manager_offices = materialize(
        contacts.select("manager", build_office_key().alias("office")).distinct()
    )
    name_node = concat(lit("name:"), name_key("manager"))
    office_node = coalesce(concat(lit("office:"), "office"), name_node)
    components = connected_components(
        manager_offices.select(name_node.alias("a"), office_node.alias("b"))
    )

    managers = (
        manager_offices.select("manager").distinct().withColumn("node", name_node)
    )
    labels = materialize(join_on(managers, components, ["node"]).drop("node"))
    networks = labels.groupBy("component").agg(
        F.min("manager").alias("network"), count("*").alias("members")
    )
    return join_on(labels, networks, ["component"]).drop("component")
