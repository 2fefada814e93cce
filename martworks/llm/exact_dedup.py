"""Exact deduplication as a stateful stream.

The stream's state is kept on disk (RocksDB) and never expires: per text digest it holds
the row that stays (its id and where its content lies) and the number of copies. A run
continues from the state of earlier runs, so a document that arrives a year later still
meets its first copy. Equal digests are only a hit; the full bytes of every hit are
then compared with the text of the row that stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.llm.rows import located, on_files, stored
from martworks.session import work_dir

#: State on disk. Without preallocated files, many small state partitions take little room.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def text_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def update_state(arrivals: DataFrame, checkpoint: str) -> DataFrame:
    """Feed a stream of (digest, doc_id, locator) to the state in ``checkpoint``; return the state.

    The result has one row per digest ever seen: digest, keep_id, keep_locator,
    group_size. The row with the largest doc_id stays (a NULL id is smaller than any;
    ties go to the greatest locator). Rows that the checkpoint has already counted are
    not counted again.
    """
    spark = arrivals.sparkSession
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        held = arrivals.groupBy("digest").agg(
            F.max(F.struct("doc_id", "locator")).alias("keep"), F.count(F.lit(1)).alias("copies")
        )
        query = (
            held.writeStream.format("noop")
            .outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    state = spark.read.format("statestore").load(checkpoint)
    kept, copies = (F.col("value")[name] for name in state.schema["value"].dataType.names)
    return state.select(
        F.col("key.digest").alias("digest"),
        kept["doc_id"].alias("keep_id"),
        kept["locator"].alias("keep_locator"),
        copies.alias("group_size"),
    )


def exact_duplicates(docs: DataFrame, digest=text_digest) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: locator, doc_id, digest, keep_id, keep_locator, group_size.

    Texts are equal when their bytes are; NULL counts as empty. Repeated rows are copies
    like any others, so exactly one row of each group has ``locator = keep_locator``. An
    empty table gives an empty result. ``digest`` maps the text column to its digest;
    should two texts share one, their rows are grouped by the text itself.
    """
    spark = docs.sparkSession
    texts = located(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))).select("locator", "row.*")
    texts = texts.withColumn("digest", digest(F.col("text")))
    folder = work_dir(spark, "exact-dedup")
    texts.select("digest", "doc_id", "locator").write.parquet(f"{folder}/arrivals")
    arrivals = spark.read.parquet(f"{folder}/arrivals")
    stream = spark.readStream.schema(arrivals.schema).parquet(f"{folder}/arrivals")
    state = stored(update_state(stream, f"{folder}/checkpoint"), "exact-dedup-state")

    several = state.where("group_size > 1").select("digest", "keep_locator")
    hits = stored(texts.join(several, "digest"), "exact-dedup-hits")
    keepers = hits.where("locator = keep_locator").select("digest", F.col("text").alias("keep_text"))
    clashes = hits.join(keepers, "digest").where("text <> keep_text").select("digest")
    found = arrivals.join(state, "digest")
    if clashes.isEmpty():
        return found
    clashes = clashes.distinct()
    mixed = hits.join(clashes, "digest", "left_semi").drop("keep_locator")
    groups = mixed.groupBy("text").agg(
        F.max(F.struct("doc_id", "locator")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    regrouped = mixed.join(groups, "text").select(
        "digest", "doc_id", "locator", F.col("keep.doc_id").alias("keep_id"), F.col("keep.locator").alias("keep_locator"), "group_size"
    )
    return found.join(clashes, "digest", "left_anti").unionByName(regrouped)


def keep_one_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the largest doc_id."""
    docs = on_files(docs)
    dropped = exact_duplicates(docs).where("locator <> keep_locator").select("locator")
    return located(docs).join(dropped, "locator", "left_anti").select("row.*")
