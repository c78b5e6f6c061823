"""Stored tables: partitioned Parquet tables in Spark's catalog, and their maintenance.

Parquet has no MERGE, so a keyed upsert is an anti-join of the touched
partitions against the change set and a union with it; every other partition
keeps its files. The partition column must be a function of the merge key, or a
changed row would leave its old copy in another partition.

No stored file is ever overwritten. Each write goes to a new folder of the table,
and once it is whole the catalog points the partitions to it. A reader finds a
partition as it was or as it is now, never missing or in part, and what a stopped
run has written is in no partition and can't come back. Folders that no partition
points to any more are listed by `superseded`.
"""

from __future__ import annotations

import math
import time
import uuid
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.session import at_once, hadoop_path

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
PARTITIONS_PER_STATEMENT = 500
STATEMENTS_AT_ONCE = 8
# Rows that a task can sort in about 150 MB of memory.
ROWS_PER_TASK = 1_000_000


class DuplicateKeyError(ValueError):
    """A change set carries a NULL or repeated merge key."""


# ---------------------------------------------------------------- tables and their folders

def read_table(spark: SparkSession, name: str) -> DataFrame | None:
    """The stored table, or None if it doesn't exist yet."""
    return spark.table(name) if spark.catalog.tableExists(name) else None


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, partition: str | None = None) -> None:
    """An empty typed table that later writes are cast to, if none exists yet."""
    if spark.catalog.tableExists(name):
        return
    fields = sorted(schema.fields, key=lambda f: f.name == partition)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet" + (f" PARTITIONED BY (`{partition}`)" if partition else ""))


def table_folder(spark: SparkSession, name: str) -> str:
    """The folder that holds all that was ever written to a table."""
    db, table = name.split(".")
    return f"{spark.catalog.getDatabase(db).locationUri.rstrip('/')}/{table}"


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{table_folder(spark, name)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _specs(spark: SparkSession, name: str, folders) -> list[str]:
    """The SQL for partitions, from the names of their folders such as `race_bucket=3`."""
    types = {f.name: f.dataType for f in spark.table(name).schema}
    out = []
    for folder in folders:
        column, _, value = folder.partition("=")
        text = str(value) if isinstance(types[column], T.NumericType) else _quoted(unquote(value))
        out.append(f"PARTITION (`{column}` = {'NULL' if value == NULL_FOLDER else text})")
    return out


def held_folders(spark: SparkSession, name: str) -> list[str]:
    """The folder names of a table's partitions."""
    return [r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]


def _run_all(spark: SparkSession, statements: list[str]) -> None:
    """Run statements that don't depend on each other, several at a time."""
    def run(some: list[str]) -> None:
        for statement in some:
            spark.sql(statement)

    at_once(*[partial(run, statements[i::STATEMENTS_AT_ONCE]) for i in range(min(STATEMENTS_AT_ONCE, len(statements)))])


def _point(spark: SparkSession, name: str, locations: dict) -> None:
    """Point partitions, named by their folders, to where their rows now are.

    A partition that exists takes a statement of its own. A large table has thousands, so they don't wait for each other.
    """
    held = set(held_folders(spark, name))
    moved, new = [], []
    for folder, spec in zip(locations, _specs(spark, name, locations)):
        if folder in held:
            moved.append(f"ALTER TABLE {name} {spec} SET LOCATION {_quoted(locations[folder])}")
        else:
            new.append(f"{spec} LOCATION {_quoted(locations[folder])}")
    _run_all(spark, moved)
    _run_all(spark, [f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(new[low:low + PARTITIONS_PER_STATEMENT])
                     for low in range(0, len(new), PARTITIONS_PER_STATEMENT)])


def superseded(spark: SparkSession, name: str) -> list[str]:
    """Folders of a table that no reader finds any more, for a retention job to remove.

    They hold replaced rows, or what a run wrote that stopped before it was whole.
    A query or load that is still running may be using them.
    """
    store, top = hadoop_path(spark, table_folder(spark, name))
    found = [v.getPath() for v in store.listStatus(top)] if store.exists(top) else []
    specs = [""]
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        specs = _specs(spark, name, held_folders(spark, name))
        found = [p.getPath() for v in found for p in store.listStatus(v) if p.isDirectory()]
    used = {spark.sql(f"DESCRIBE TABLE EXTENDED {name} {spec}").where("col_name = 'Location'").first()[1] for spec in specs}
    return sorted({p.toString() for p in found} - used)


# ---------------------------------------------------------------- whole writes

def replace_table(df: DataFrame, name: str) -> None:
    """Replace the whole table with a full snapshot."""
    spark = df.sparkSession
    ensure_table(spark, name, df.schema)
    folder = _new_folder(spark, name)
    align(df, spark.table(name)).write.parquet(folder)
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_quoted(folder)}")


def clustered(df: DataFrame, partition: str, sort_by=()) -> DataFrame:
    """Rows grouped by output partition before a partitioned write.

    Without it every task writes a file into every partition it holds rows for,
    multiplying small files by the task count. The rebalance hint lets adaptive
    execution split an oversized partition (a hot race bucket) across several
    tasks and merge small ones, so no single task writes a skewed share.
    `sort_by` orders rows inside each file, so Parquet row-group statistics let
    later filters on those columns skip most of a partition.
    """
    out = df.hint("rebalance", partition)
    if sort_by:
        # The partition column comes first: a partitioned write keeps this order and adds no sort of its own.
        out = out.sortWithinPartitions(partition, *sort_by)
    return out


def gathered(df: DataFrame, column: str, count: int) -> DataFrame:
    """Each value of `column` in one task, and so few of about `count` rows in each that sorting them needs no disk.

    The session's number of shuffle partitions doesn't follow the input, and adaptive execution
    merges partitions by their compressed size, which rows exceed several times once they are sorted.
    """
    if count <= ROWS_PER_TASK:
        return df.repartition(column)
    return df.repartition(max(math.ceil(count / ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism), column)


def overwrite_partitions(df: DataFrame, name: str, partition: str, sort_by=(), together: bool = False) -> list[str]:
    """Replace the partitions present in `df`; create the table if absent.

    `df` may read the table itself. With `together`, each partition's rows already are in one
    task and are written from there, without being moved again. Returns the names of the
    folders written, one per partition.
    """
    spark = df.sparkSession
    ensure_table(spark, name, df.schema, partition)
    folder = _new_folder(spark, name)
    rows = align(df, spark.table(name))
    rows = rows.sortWithinPartitions(partition, *sort_by) if together else clustered(rows, partition, sort_by)
    rows.write.partitionBy(partition).parquet(folder)
    store, at = hadoop_path(spark, folder)
    written = [s.getPath().getName() for s in store.listStatus(at) if s.isDirectory()]
    _point(spark, name, {part: f"{folder}/{part}" for part in written})
    return written


def replace_partitioned(df: DataFrame, name: str, partition: str, sort_by=(), together: bool = False) -> None:
    """Replace the whole table, partitioned: no partition of the old content survives."""
    spark = df.sparkSession
    written = overwrite_partitions(df, name, partition, sort_by, together)
    empty_folders(spark, name, [folder for folder in held_folders(spark, name) if folder not in written])


def empty_folders(spark: SparkSession, name: str, folders: list[str]) -> None:
    """Leave the partitions of these folder names without rows."""
    if not folders:
        return
    nothing = _new_folder(spark, name)
    store, at = hadoop_path(spark, nothing)
    store.mkdirs(at)
    _point(spark, name, {folder: nothing for folder in folders})


def write_parquet(df: DataFrame, path: str, partition: str | None = None) -> None:
    """Plain Parquet files with no catalog entry, replacing whatever the folder held."""
    writer = df.write.partitionBy(partition) if partition else df.write
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def append_table(df: DataFrame, name: str, partition: str | None = None) -> None:
    """Append without replacing; a replay repeats rows."""
    spark = df.sparkSession
    ensure_table(spark, name, df.schema, partition)
    align(df, spark.table(name)).write.insertInto(name)


def drop_and_append(df: DataFrame, name: str, partition: str) -> None:
    """Drop each incoming partition with its rows, then append the change set.

    Between the two steps a reader misses those partitions; `overwrite_partitions` has no such gap.
    """
    spark = df.sparkSession
    ensure_table(spark, name, df.schema, partition)
    held = set(held_folders(spark, name))
    specs = _specs(spark, name, [f for f in (folder_name(partition, v) for v in touched_values(df, partition)) if f in held])
    for low in range(0, len(specs), PARTITIONS_PER_STATEMENT):
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS " + ", ".join(specs[low:low + PARTITIONS_PER_STATEMENT]))
    append_table(df, name, partition)


# ---------------------------------------------------------------- keyed merges

def folder_name(partition: str, value) -> str:
    return f"{partition}={NULL_FOLDER if value is None else value}"


def replace_parts(df: DataFrame, name: str, partition: str, values, sort_by=(), together: bool = False) -> None:
    """Make `df` the whole content of the given partitions, also of those it has no rows for."""
    spark = df.sparkSession
    written = overwrite_partitions(df, name, partition, sort_by, together)
    empty_folders(spark, name, sorted(set(held_folders(spark, name)) & {folder_name(partition, v) for v in values} - set(written)))


def touched_values(df: DataFrame, partition: str) -> list:
    """Distinct partition values of a change set.

    A change set is one delivery, so this is bounded by the partitions one
    delivery touches; it is collected to prune the target scan statically.
    """
    return [r[0] for r in df.select(partition).distinct().collect()]


def in_partitions(partition: str, values):
    """Whether a row lies in one of the partitions; a NULL value is a partition of its own."""
    found = F.col(partition).isin([v for v in values if v is not None])
    return found | F.col(partition).isNull() if None in values else found


def check_keys(df: DataFrame, keys) -> None:
    """Fail before writing when a merge key is NULL or repeated in the change set."""
    keys = list(keys)
    null_cond = None
    for k in keys:
        c = F.col(k).isNull()
        null_cond = c if null_cond is None else (null_cond | c)
    bad = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
             .where((F.col("_n") > 1) | null_cond).limit(1).collect())
    if bad:
        raise DuplicateKeyError(f"merge key {keys} is NULL or repeated, e.g. {bad[0].asDict()}")


def align(df: DataFrame, target: DataFrame) -> DataFrame:
    """The change set in the target's column order and types, partition column last."""
    types = {f.name: f.dataType for f in target.schema.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in target.columns])


def upsert(df: DataFrame, name: str, keys, partition: str, check: bool = True,
           newer_only: str | None = None, sort_by=(), together: bool = False) -> None:
    """Keyed merge: matched rows take all new values, new rows are inserted, the rest stay.

    With `newer_only` (a delivery-date column), a stored row is replaced only by a
    row at least as new, so applying deliveries out of order converges to the
    same table as applying them in order. Stored and new rows then meet in their
    partition's task and are written from there, so they are moved only once.
    `together` tells that this already holds for the change set.
    """
    keys = list(keys)
    spark = df.sparkSession
    if check:
        check_keys(df, keys)
    target = read_table(spark, name)
    if target is None:
        overwrite_partitions(df, name, partition, sort_by, together)
        return
    df = align(df, target)
    touched = touched_values(df, partition)
    if not touched:
        return
    existing = target.where(in_partitions(partition, touched))
    if newer_only:
        both = existing.withColumn("_src", F.lit(0)).unionByName(df.withColumn("_src", F.lit(1)))
        order = F.struct(F.col(newer_only), F.col("_src"))
        rest = [c for c in target.columns if c not in keys and c != partition]
        merged = (gathered(both, partition, existing.count()).groupBy(partition, *keys)
                      .agg(F.max_by(F.struct(*rest), order).alias("_r"))
                      .select(partition, *keys, *[F.col("_r").getField(c).alias(c) for c in rest])
                      .select(*target.columns))
    else:
        merged = existing.join(df.select(*keys), keys, "left_anti").unionByName(df)
    overwrite_partitions(merged, name, partition, sort_by, together=newer_only is not None)


def upsert_columns(df: DataFrame, name: str, keys, partition: str, update_cols,
                   stamp_col: str = "updated_date", created_col: str = "created_date",
                   now=None, delete: DataFrame | None = None, check: bool = True,
                   sort_by=()) -> None:
    """Merge that sets only `update_cols` and the update stamp on a match.

    Inserted rows get a creation stamp and a NULL update stamp; matched rows keep
    their other columns, creation stamp included. An update to NULL is applied
    (presence comes from the join side, not from `coalesce`). Keys listed in
    `delete` are removed; a partition they empty is left with no rows. If `delete`
    carries the partition column, only its partitions are searched for them.
    """
    from paddock.functions import audit_timestamp
    keys = list(keys)
    spark = df.sparkSession
    if check:
        check_keys(df, keys)
    stamp = audit_timestamp(now)
    target = read_table(spark, name)
    if target is None:
        first = (df.withColumn(created_col, stamp)
                   .withColumn(stamp_col, F.lit(None).cast("timestamp")))
        if delete is not None:
            first = first.join(delete.select(*keys), keys, "left_anti")
        overwrite_partitions(first, name, partition, sort_by)
        return
    src = (df.withColumn(created_col, stamp)
             .withColumn(stamp_col, F.lit(None).cast("timestamp")))
    src = align(src, target)
    touched = set(touched_values(src, partition))
    if delete is not None:
        if partition in delete.columns:
            touched |= set(touched_values(delete, partition))
        else:
            touched |= set(touched_values(target.join(delete.select(*keys).distinct(), keys, "left_semi"), partition))
    if not touched:
        return
    existing = target.where(in_partitions(partition, touched))
    s = src.alias("s")
    t = existing.alias("t")
    cond = [F.col(f"s.{k}") == F.col(f"t.{k}") for k in keys]
    j = t.withColumn("_t", F.lit(True)).alias("t").join(
        s.withColumn("_s", F.lit(True)).alias("s"), cond, "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}")).alias(c))
        elif c in update_cols:
            out.append(F.when(F.col("s._s"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c == stamp_col:
            out.append(F.when(F.col("s._s") & F.col("t._t"), stamp)
                        .otherwise(F.col(f"t.{c}")).cast("timestamp").alias(c))
        else:
            out.append(F.when(F.col("t._t"), F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    merged = j.select(*out)
    if delete is not None:
        merged = merged.join(delete.select(*keys).distinct(), keys, "left_anti")
        merged = merged.select(*target.columns)
    replace_parts(merged, name, partition, touched, sort_by)


# ---------------------------------------------------------------- layers and views

def reset_layer(spark: SparkSession, db: str) -> None:
    """Drop a layer with all its tables, views and stored data, and create it again, empty, where it was."""
    location = spark.catalog.getDatabase(db).locationUri
    spark.sql(f"DROP DATABASE {db} CASCADE")
    spark.sql(f"CREATE DATABASE {db} LOCATION {_quoted(location)}")


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Name a change set for SQL."""
    df.createOrReplaceTempView(name)
    return df


def stored_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Save a query as a view that is evaluated again on each read."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)
