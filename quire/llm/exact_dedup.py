"""Exact deduplication of texts with a stateful stream.

Each document arrives in the stream as a small record: the digest of its
normalised text, its id and a locator of its content. The stream's state, kept
on disk by the state store and never expired, holds for each digest the
smallest document id, that document's locator and the number of arrivals. When
a digest is hit more than once, the full texts behind it are compared, so two
different texts with one digest stay apart.

Given a history folder, a call continues from the state of earlier calls: new
deliveries are checked against all before, whose texts are fetched by locator.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.session import fresh_dir
from quire.sources import fs
from quire.sources.tables import materialize

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalized(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), "[ \\t-\\r]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


ARRIVALS = "doc_id long, digest string, locator string, delivery int"


def _digest_groups(spark: SparkSession, root: str) -> DataFrame:
    """``digest, keep_id, first_delivery, locator, arrivals`` after streaming the
    new arrival records under ``root`` through the keyed state kept there."""
    out = f"{root}/updates"
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", "128")
    # Many small stores: write changes only, and reserve no disk ahead.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    stream = session.readStream.schema(ARRIVALS).parquet(f"{root}/arrivals/*")
    state = stream.groupBy("digest").agg(
        F.min(F.struct("delivery", "doc_id", "locator")).alias("first"), F.count(F.lit(1)).alias("arrivals"))

    def save(updates: DataFrame, batch: int) -> None:
        updates.write.mode("overwrite").parquet(f"{out}/batch={batch}")

    query = (state.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).foreachBatch(save).start())
    query.awaitTermination()
    schema = "digest string, first struct<delivery: int, doc_id: long, locator: string>, arrivals long, batch int"
    updates = spark.read.schema(schema).option("basePath", out).parquet(out) if fs.exists(spark, out) else spark.createDataFrame([], schema)
    # A digest's last update has the most arrivals.
    latest = updates.groupBy("digest").agg(F.max_by(F.struct("first", "arrivals"), "arrivals").alias("s"))
    return latest.select("digest", F.col("s.first.doc_id").alias("keep_id"), F.col("s.first.delivery").alias("first_delivery"),
                         F.col("s.first.locator").alias("locator"), F.col("s.arrivals").alias("arrivals"))


def deduplicate(docs: DataFrame, digest: Callable[[Column], Column] = sha256,
                history: str | None = None, delivery: int = 0) -> DataFrame:
    """Find, for every document, the one that stays of all with its text.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are
    ignored. Texts are equal when they are identical after each run of ASCII
    white space is replaced by one space; a null text counts as empty. Returns
    ``doc_id, keep_id, group_size, kept, digest`` for every row, where
    ``keep_id`` is the smallest id of the group. Rows that repeat the kept
    ``doc_id`` are all marked as kept. An empty table gives an empty result.

    ``history`` names a shared folder that carries the state from one delivery
    to the next. Deliveries are numbered in the order they come in, and ids are
    unique over all of them. A text that an earlier delivery brought stays there,
    whatever its id, and ``group_size`` counts all deliveries so far (where two
    texts share a digest: this delivery and the document that stays). Repeating
    a delivery, after a failure for example, changes nothing.
    """
    spark = docs.sparkSession
    root = history or fresh_dir(spark, "dedup")
    content = f"{root}/content/{delivery}"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalized(F.col("text")).alias("text"),
                        F.lit(content).alias("locator") if history else F.input_file_name().alias("locator"),
                        F.lit(delivery).alias("delivery")).withColumn("digest", digest(F.col("text")))
    path = f"{root}/arrivals/{delivery}"
    if not fs.is_committed(spark, path):
        texts.select("doc_id", "digest", "locator", "delivery").write.mode("overwrite").parquet(path)
    arrivals = spark.read.schema(ARRIVALS).parquet(path)
    groups = materialize(_digest_groups(spark, root), "dedup-groups")
    result = arrivals.join(groups, "digest").select(
        "doc_id", "keep_id", F.col("arrivals").alias("group_size"), (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest")

    # Compare full texts behind each digest that was hit again. The texts are
    # dealt out by document id; equal ones then meet as one pre-aggregated row.
    hits = groups.filter("arrivals > 1").select("digest")
    hit_ids = arrivals.join(hits, "digest", "left_semi").select("doc_id").distinct()
    compared = texts.join(hit_ids, "doc_id", "left_semi").select("digest", "text")
    if history:
        known = groups.filter(F.col("first_delivery") < delivery).join(arrivals, "digest", "left_semi")
        # One locator for each earlier delivery.
        places = [r.locator for r in known.select("locator").distinct().collect()]
        if places:
            compared = compared.unionByName(_contents(spark, places).join(known, "digest", "left_semi").select("digest", "text"))
    collided = compared.distinct().groupBy("digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest")
    collided.write.mode("overwrite").parquet(f"{root}/collided/{delivery}")
    collided = spark.read.schema("digest string").parquet(f"{root}/collided/*")
    if not collided.isEmpty():
        apart = texts.select("delivery", "doc_id", "digest", "text")
        earlier = [f"{root}/content/{d}" for d in fs.list_dirs(spark, f"{root}/content") if int(d) < delivery]
        if earlier:
            apart = apart.unionByName(_contents(spark, earlier))
        by_text = Window.partitionBy("digest", "text")
        first = F.min(F.struct("delivery", "doc_id")).over(by_text)["doc_id"]
        apart = apart.join(collided, "digest", "left_semi").select(
            "delivery", "doc_id", first.alias("keep_id"), F.count(F.lit(1)).over(by_text).alias("group_size"), "digest")
        apart = apart.filter(F.col("delivery") == delivery).withColumn("kept", F.col("doc_id") == F.col("keep_id"))
        result = result.join(collided, "digest", "left_anti").select(*result.columns).unionByName(apart.select(*result.columns))
    if history:
        stay = result.filter("kept").select("doc_id").distinct()
        (texts.join(stay, "doc_id", "left_semi").select("delivery", "doc_id", "digest", "text")
         .write.mode("overwrite").parquet(content))
    return result


def _contents(spark: SparkSession, places: list[str]) -> DataFrame:
    return spark.read.schema("delivery int, doc_id long, digest string, text string").parquet(*places)
