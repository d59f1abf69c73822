"""Customer entities: customer names linked through shared tax codes.

A VAT line links its customer to its tax code; an entity is all customers that
can be reached from each other through such links. Every customer of a code is
linked to the code's first customer in name order, so a code shared by many adds
one link for each of them, not one for each pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.operators.components import connected_components
from shopledger.sources.tables import ensure_checkpoint_dir


def customer_entity_groups(tax: DataFrame) -> DataFrame:
    """Every named customer with its entity, named by the entity's first customer, and the entity's size."""
    ensure_checkpoint_dir(tax.sparkSession)
    named = tax.where("customer IS NOT NULL").select("customer", "tax_id").distinct().checkpoint()
    codes = named.where("tax_id IS NOT NULL")
    firsts = codes.groupBy("tax_id").agg(F.min("customer").alias("first"))
    entities = connected_components(codes.join(firsts, "tax_id").select("customer", "first")).toDF("customer", "entity")
    members = named.join(entities, "customer", "left").withColumn("entity", F.coalesce("entity", "customer"))
    sizes = members.groupBy("entity").agg(
        F.count_distinct("customer").alias("entity_customers"), F.count_distinct("tax_id").alias("entity_tax_ids")
    )
    return (
        members.select("customer", "entity")
        .distinct()
        .join(sizes, "entity")
        .select("customer", "entity", "entity_customers", "entity_tax_ids")
    )
