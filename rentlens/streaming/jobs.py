"""Streaming jobs: listing ingest, walk scoring of arriving listings, quality windows."""

from __future__ import annotations

import os
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rentlens import schemas
from rentlens.operators import drift as D
from rentlens.operators import walkscore as W
from rentlens.session import cut_lineage, path_exists
from rentlens.streaming.sinks import own_batch, read_sink, write_batch


def read_stream(spark: SparkSession, path: str, schema, files_per_trigger: int = 1,
                bytes_per_trigger: int | None = None) -> DataFrame:
    """A stream of Parquet files with an explicit schema (arrival order is file order).

    A folder is watched as it is; a single file is watched inside its folder through
    a file-name filter. With ``bytes_per_trigger`` a micro-batch takes files
    up to that size instead of a fixed number, so many small files don't make many batches.
    """
    most = ("maxFilesPerTrigger", files_per_trigger) if bytes_per_trigger is None else ("maxBytesPerTrigger", bytes_per_trigger)
    reader = spark.readStream.schema(schema).option(*most)
    local = path.replace("file:", "")
    if os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def only_new_ids(stream: DataFrame, sink: str, checkpoint: str, known: DataFrame | None = None):
    """``stream`` with one document for each id, and a function that drops known ids from a batch.

    Spark's state holds the ids seen so far, so a micro-batch reads nothing but its own
    rows. Ids that others have put into ``sink``, and those of ``known``, are stored beside
    the checkpoint when the stream starts, and enter the state as a second stream. An id
    that comes from both in one batch may keep either row. So the batches that can hold
    newly stored ids are compared with them: the one that a failure left unfinished and the
    first one after it. Only one stream may write to a sink at a time.
    """
    spark, folder = stream.sparkSession, os.path.join(checkpoint, "known_ids")
    stored = read_sink(spark, sink)
    others = [] if known is None else [known.select("id")]
    if stored is not None:
        others.append(stored.filter(~F.col("batch_id").startswith(own_batch(checkpoint, ""))).select("id"))
    ids = reduce(DataFrame.unionByName, others, spark.createDataFrame([], "id bigint")).distinct()
    before = path_exists(spark, folder)
    if before:
        ids = ids.join(spark.read.schema("id bigint").parquet(folder), "id", "left_anti")
    ids = cut_lineage(ids)
    if not before or not ids.isEmpty():
        ids.write.mode("append").parquet(folder)
    seeds = spark.readStream.schema("id bigint").parquet(folder).withColumn("_known", F.lit(True))
    arriving = stream.withColumn("_known", F.lit(False)).unionByName(seeds, allowMissingColumns=True)
    batches = count()

    def unknown(batch: DataFrame) -> DataFrame:
        rows = batch.filter(~F.col("_known")).drop("_known")
        return rows.join(ids, "id", "left_anti") if next(batches) < 2 else rows

    return arriving.dropDuplicates(["id"]), unknown


def start_with_state_on_disk(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a stream whose state may outgrow memory: it is kept in RocksDB unless the session names a store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None):
        return writer.start()
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.start()
    finally:
        spark.conf.unset(key)


def stream_ingest(stream: DataFrame, sink: str, checkpoint: str, trigger_available_now: bool = True):
    """Append each listing id once to ``sink`` as documents arrive; restart-safe."""
    arriving, unknown = only_new_ids(stream, sink, checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(unknown(batch), sink, own_batch(checkpoint, batch_id))

    writer = arriving.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    return start_with_state_on_disk(writer, stream.sparkSession)


def stream_walk_scores(stream: DataFrame, pois: DataFrame, scored_ids: DataFrame, sink: str, checkpoint: str,
                       k: int = 100):
    """Append a walk score for each arriving listing that has a location and no score yet."""
    located = stream.select("id", F.col("location.latitude").alias("latitude"),
                            F.col("location.longitude").alias("longitude")).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    arriving, unknown = only_new_ids(located, sink, checkpoint, scored_ids)

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = cut_lineage(unknown(batch))
        scores = W.score_points(W.point_side(rows), pois, k)
        out = W.attach_scores(rows, scores).select(
            "id", "latitude", "longitude", F.struct(*schemas.CATEGORIES, "walk_score").alias("scores"))
        write_batch(out, sink, own_batch(checkpoint, batch_id))

    writer = arriving.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return start_with_state_on_disk(writer, stream.sparkSession)


def quality_windows(stream: DataFrame, lateness: str, width: str = "12 hours") -> DataFrame:
    """Error metrics and feature means per tumbling event-time window and dataset."""
    scored = F.col("prediction").isNotNull() & F.col("target").isNotNull()
    err = F.when(scored, F.col("prediction") - F.col("target"))
    return (stream.withWatermark("scored_at", lateness)
            .groupBy(F.window("scored_at", width).alias("w"), "dataset")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(scored).alias("n_scored"),
                 F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mean_abs_error"),
                 F.avg("bedrooms").alias("mean_bedrooms"), F.avg("walk_score").alias("mean_walk_score"))
            .select(F.col("w.start").alias("window_start"), "dataset", "n_rows", "n_scored", "rmse",
                    "mean_abs_error", "mean_bedrooms", "mean_walk_score"))


def upsert_batch(sink: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)
    return run


def stream_quality(stream: DataFrame, sink: str, checkpoint: str, lateness: str, width: str = "12 hours",
                   mode: str = "append"):
    """Windowed monitor. ``append`` writes each window once the watermark closes it;
    ``update`` also writes open windows as they change (the sink keeps the latest)."""
    return (quality_windows(stream, lateness, width).writeStream.outputMode(mode)
            .foreachBatch(upsert_batch(sink)).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def drift_batch(sink: str, reference: DataFrame):
    """foreachBatch: store the windows' changed value counts, then their drift anew.

    Counts only grow, so the largest stored one is a value's current count, also when a
    batch is repeated. A window's drift rows replace those stored before.
    """
    counts = os.path.join(sink, "counts")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, counts, batch_id, ["window_start"])
        stored = read_sink(spark, counts)
        changed = stored.filter(F.col("batch_id") == batch_id).select("window_start").distinct()
        current = stored.join(F.broadcast(changed), "window_start", "left_semi").groupBy(
            "window_start", "column_name", "value").agg(F.max("n").alias("n"))
        drifts = D.window_drift(cut_lineage(current), reference).repartition("window_start")
        drifts.write.partitionBy("window_start").mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").parquet(os.path.join(sink, "drift"))
    return run


def stream_drift(stream: DataFrame, reference: DataFrame, sink: str, checkpoint: str, lateness: str,
                 width: str = "12 hours"):
    """Drift of every monitored column per event-time window of ``stream`` against ``reference``.

    ``reference`` holds value counts. Spark's state keeps the counts of all windows that
    ``lateness`` leaves open; each micro-batch hands on only those that changed.
    """
    rows = stream.withWatermark("scored_at", lateness).withColumn("w", F.window("scored_at", width))
    windows = D.counted_values(rows, D.MONITORED, ["w"]).withColumn("window_start", F.col("w.start")).drop("w")
    return (windows.writeStream.outputMode("update").foreachBatch(drift_batch(sink, reference))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_windows(spark: SparkSession, sink: str) -> DataFrame | None:
    """Final sink view: for each window and dataset, the row of its latest batch."""
    rows = read_sink(spark, sink)
    if rows is None:
        return None
    keep = [c for c in rows.columns if c != "batch_id"]
    return rows.groupBy("window_start", "dataset").agg(
        F.max_by(F.struct(*keep), "batch_id").alias("r")).select("r.*")
