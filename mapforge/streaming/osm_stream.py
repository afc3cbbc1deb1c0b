"""Keeps the imported map layers current while element versions arrive as a stream.

The three element tables are read as file streams, brought to one row shape and unioned. Each
micro-batch is applied with ``foreachBatch``:

1. the batch's version rows are upserted into the stored element state (highest version per
   element, deletions kept as tombstones), which is idempotent and order-free, so late, repeated
   and out-of-order rows end in the same state;
2. the affected elements (changed elements, ways over changed nodes, relations over affected
   ways) have their layer rows rebuilt from that state and swapped into the stored layer table.

A replayed batch after a restart repeats both steps with the same outcome, and the stream's own
checkpoint records which files were consumed, so a restart neither loses nor doubles rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapforge.plans import changes as CH
from mapforge.plans import maintenance as M
from mapforge.sources import osm as O
from mapforge.sources.layers import current_version, write_layer

LAYER_COLUMNS = ["target", "osm_type", "osm_id", "attrs", "geom"]


def _as_rows(df: DataFrame, osm_type: str) -> DataFrame:
    """One row shape for all three element types."""
    cols = {c: F.col(c) for c in df.columns}
    null = {
        "lon": "double",
        "lat": "double",
        "node_refs": "array<bigint>",
        "members": "array<struct<type:string,ref:bigint,role:string>>",
    }
    return df.select(
        F.lit(osm_type).alias("osm_type"),
        F.col(O.ID_COLUMN[osm_type]).alias("osm_id"),
        "version",
        "changeset",
        "ts",
        "visible",
        *[cols.get(c, F.lit(None).cast(t)).alias(c) for c, t in null.items()],
        "tags",
    )


def _split(rows: DataFrame) -> O.OsmTables:
    """Element-table form of the unioned rows."""

    def part(osm_type: str) -> DataFrame:
        schema = O.SCHEMAS[osm_type]
        sel = rows.filter(F.col("osm_type") == osm_type).withColumnRenamed(
            "osm_id", O.ID_COLUMN[osm_type]
        )
        return sel.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    return O.OsmTables(part("node"), part("way"), part("relation"))


class LayerStreamSink:
    """Applies micro-batches of element rows to the stored state and layer tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = M.MapStore(spark, root)
        self.spark = spark

    def _state(self) -> O.OsmTables:
        tables = {}
        for t, table in M.STATE_TABLES.items():
            if current_version(self.spark, self.store.path(table)):
                tables[t] = self.store.read(table)
            else:
                tables[t] = self.spark.createDataFrame([], O.SCHEMAS[t])
        return O.OsmTables(tables["node"], tables["way"], tables["relation"])

    def layers(self) -> DataFrame:
        if current_version(self.spark, self.store.path("layers")):
            return self.store.read("layers").select(*LAYER_COLUMNS)
        return None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        changes = _split(batch.checkpoint(eager=True))
        state = self._state()
        latest = CH.apply_changes(state, changes)
        only = M.affected_elements(latest, changes)
        for t, table in M.STATE_TABLES.items():
            only[t] = only[t].checkpoint(eager=True)
        new_state = {t: latest.of(t).checkpoint(eager=True) for t in M.STATE_TABLES}
        latest = O.OsmTables(new_state["node"], new_state["way"], new_state["relation"])
        old = self.layers()
        if old is None:
            from mapforge.plans import layers as L

            patched = L.layer_rows(L.Assembler(O.current_tables(latest)), only=only)
        else:
            patched = M.patch_layers(old, latest, only)
        write_layer(
            patched.select(*LAYER_COLUMNS),
            self.store.path("layers"),
            key=["target", "osm_type", "osm_id"],
        )
        for t, table in M.STATE_TABLES.items():
            write_layer(new_state[t], self.store.path(table), key=None)


def start(
    spark: SparkSession,
    data_dir: str,
    root: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Starts the stream over the element tables in ``data_dir``; returns the streaming query."""
    streams = []
    for osm_type, table in O.TABLE_NAMES.items():
        src = (
            spark.readStream.schema(O.SCHEMAS[osm_type])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            # a table is a file, several files or a folder of files
            .parquet(os.path.join(data_dir, f"{table}*.parquet"))
        )
        streams.append(_as_rows(src, osm_type))
    rows = streams[0].unionByName(streams[1]).unionByName(streams[2])
    sink = LayerStreamSink(spark, root)
    writer = rows.writeStream.foreachBatch(sink).option(
        "checkpointLocation", os.path.join(root, "_stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_end(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Consumes every available row and returns the stored layers.

    Every batch writes the whole state again, so many files are better read in few batches.
    """
    query = start(spark, data_dir, root, max_files_per_trigger)
    query.awaitTermination()
    return LayerStreamSink(spark, root).layers()
