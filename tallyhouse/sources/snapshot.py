"""OData snapshot pages: flattening them into typed change-log rows.

A snapshot page is one JSON document whose ``value`` array holds current items:
``Id``, ``Verwijderd`` (absent means false), ``GewijzigdOp`` (source time),
``ApiGewijzigdOp`` (publication time), the entity's properties, ``<Target>_Id``
for a to-one link and an array of ``{"Id": ...}`` objects for a to-many link.
Pages are parsed with ``from_json`` against a schema generated from the entity's
allowlist, so properties outside it are never read, and exploded into rows on
the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse import specs
from tallyhouse.functions.timestamps import source_instant


def item_schema(entity: specs.Entity) -> T.StructType:
    """The allowlisted properties of one snapshot item; timestamps read as text."""
    fields = [
        T.StructField("Id", T.StringType()),
        T.StructField("Verwijderd", T.BooleanType()),
        T.StructField("GewijzigdOp", T.StringType()),
        T.StructField("ApiGewijzigdOp", T.StringType()),
    ]
    for col in entity.columns:
        if col.kind == "links":
            dtype = T.ArrayType(T.StructType([T.StructField("Id", T.StringType())]))
        elif isinstance(col.type, T.TimestampType):
            dtype = T.StringType()
        else:
            dtype = col.type
        fields.append(T.StructField(col.odata_name, dtype))
    return T.StructType(fields)


def page_schema(entity: specs.Entity) -> T.StructType:
    return T.StructType([T.StructField("value", T.ArrayType(item_schema(entity)))])


def land_snapshot_rows(
    pages: DataFrame,
    entity: specs.Entity,
    batch_id: Column,
    loaded_at: Column,
) -> DataFrame:
    """Typed log rows of ``entity`` from its snapshot pages (column ``body``).

    ``batch_id`` may use the pages' other columns (such as a page number). Rows
    carry ``origin='snapshot'`` and a NULL token; a missing deleted flag is false.
    """
    items = pages.select(
        batch_id.alias("_batch_id"),
        F.explode(F.from_json("body", page_schema(entity), {"mode": "FAILFAST"})["value"]).alias(
            "_item"
        ),
    )
    item = F.col("_item")
    cols = [
        item["Id"].alias("id"),
        F.coalesce(item["Verwijderd"], F.lit(False)).alias("deleted"),
        source_instant(item["GewijzigdOp"]).alias("source_updated"),
        source_instant(item["ApiGewijzigdOp"]).alias("api_updated"),
        F.lit(None).cast("bigint").alias("resume_token"),
        F.lit("snapshot").alias("origin"),
        F.col("_batch_id").alias("batch_id"),
        loaded_at.alias("loaded_at"),
    ]
    for col in entity.columns:
        value = item[col.odata_name]
        if col.kind == "links":
            value = F.sort_array(
                F.coalesce(F.transform(value, lambda link: link["Id"]), F.array().cast("array<string>"))
            )
        elif isinstance(col.type, T.TimestampType):
            value = source_instant(value)
        cols.append(value.alias(col.name))
    return items.select(*cols)


def land_all_entities(pages: DataFrame) -> DataFrame:
    """Rows of every entity's pages in the shared log columns, named by their log."""
    shared = ["id", "deleted", "source_updated", "api_updated", "resume_token", "origin"]
    frames = [
        land_snapshot_rows(
            pages.filter(F.col("entity") == entity.name), entity, F.lit(None).cast("string"), F.current_timestamp()
        ).select(F.lit(entity.table).alias("log"), *shared)
        for entity in specs.ENTITIES
    ]
    return reduce(DataFrame.unionByName, frames)
