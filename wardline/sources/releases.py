"""Publish several tables and views as one.

A release is a list of relations: stored versions of tables, and views as SQL text over
them.  The list is itself a small stored table, which counts once it is complete, so a
run that fails on the way leaves the release before it in force.  Any session can open
the newest release and then read its relations as ``schema.name``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wardline.sources.tables import Warehouse, register_table

TABLE, VIEW = "table", "view"
MANIFEST = "relations"
_SCHEMA = "place int, schema_name string, relation_name string, relation_kind string, definition string, written long"


class Relation(NamedTuple):
    """A table's location and rows written, or a view's SQL."""

    schema_name: str
    relation_name: str
    relation_kind: str
    definition: str
    written: int | None = None

    @property
    def full_name(self) -> str:
        return f"{self.schema_name}.{self.relation_name}"


def store_table(store: Warehouse, df: DataFrame, schema: str, name: str) -> tuple[Relation, DataFrame]:
    """Store a table for a release, which readers see only once that is published."""
    counted = Observation()
    stored = store.replace(df.observe(counted, F.count(F.lit(1)).alias("rows")), f"{schema}/{name}")
    return Relation(schema, name, TABLE, store.location(f"{schema}/{name}"), counted.get["rows"]), stored


def publish_release(store: Warehouse, relations: list[Relation]) -> None:
    """Make ``relations`` the newest release and open it.  Views may read what stands before them in the list."""
    rows = [(place, *relation) for place, relation in enumerate(relations)]
    store.replace(store.spark.createDataFrame(rows, _SCHEMA).coalesce(1), MANIFEST)
    open_release(store)


def open_release(store: Warehouse) -> list[Relation]:
    """Let SQL in this session, and in all that share its catalog, read the newest release."""
    relations = [Relation(*r[1:]) for r in store.table(MANIFEST).orderBy("place").collect()]
    for relation in relations:
        store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {relation.schema_name}")
        if relation.relation_kind == TABLE:
            register_table(store.spark, relation.full_name, relation.definition)
        else:
            store.spark.sql(f"CREATE OR REPLACE VIEW {relation.full_name} AS {relation.definition}")
    return relations


def count_rows(store: Warehouse, relations: list[Relation]) -> list[int | None]:
    """Rows of each relation, read by its name; None where it can't be read."""
    return [store.spark.table(r.full_name).count() if store.spark.catalog.tableExists(r.full_name) else None for r in relations]
