"""Stored tables: derived results written once and read by later jobs.

The storage folder is the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so stored tables survive the loss of any executor
and cut long lineages.  Only a local-mode session without that setting gets a
private folder of its own, as tests do.

Of the versions that one run writes, the last two stay: readers of the one before the newest
can finish.  Nothing that another run wrote is ever removed.
"""

from __future__ import annotations

import hashlib
import tempfile
import threading
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, taken from the session.

    A cluster session must name ``spark.checkpoint.dir``.  A local session that
    lacks it gets a fresh private folder, recorded in the session so later
    calls agree.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running jobs"
        )
    root = tempfile.mkdtemp(prefix="stallwise-store-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def table_location(spark: SparkSession, name: str, *scope: object) -> str:
    """Where the table ``name`` built from ``scope`` (data folder, run time...) lives: the same in every session."""
    key = hashlib.sha256("\n".join(map(str, scope)).encode()).hexdigest()[:16]
    return f"{storage_root(spark)}/stallwise/{key}/{name}"


def files_digest(spark: SparkSession, path: str) -> str:
    """Digest of name, size and time of every file under ``path``, which changes whenever one of them does.

    Spark lists the files; it opens none.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return "/".join(map(str, files.agg(F.count(F.lit(1)), F.sum(state)).first()))


#: What this process wrote, by table: folders of whole versions, version numbers of parts, and folders of the parts replaced last.
_VERSIONS: dict[str, list[str]] = {}
_PART_VERSIONS: dict[str, set[int]] = {}
_REPLACED: dict[str, list[str]] = {}


def _remove(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders that this process wrote."""
    context = spark.sparkContext
    for folder in folders:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def newest(spark: SparkSession, location: str) -> tuple[int, str]:
    """Number of the newest committed version of a stored table (0 if there is none), and what it was built from."""
    try:
        markers = spark.read.schema("value STRING").text(f"{location}/_commits")
    except AnalysisException:
        return 0, ""
    fields = F.split("value", " ")
    last = markers.agg(F.max(F.struct(fields[0].cast("int").alias("version"), F.get(fields, F.lit(1)).alias("inputs"))).alias("last")).first()["last"]
    return (last["version"], last["inputs"] or "") if last else (0, "")


def latest_version(spark: SparkSession, location: str) -> int:
    """Number of the newest committed version of a stored table, 0 if there is none."""
    return newest(spark, location)[0]


#: Held while a session setting differs from its usual value, so that no other thread takes that for the usual one.
_SETTING = threading.Lock()


def read_folders(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """The Parquet table at ``path``, whose many folders are listed by as many tasks as the cluster runs at once."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with _SETTING:
        usual = spark.conf.get(name)
        spark.conf.set(name, str(spark.sparkContext.defaultParallelism))
        try:
            return spark.read.schema(schema).parquet(path)
        finally:
            spark.conf.set(name, usual)


def by_folder(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` in ranges of ``order``, one for each shuffle partition: many small folders are then written side by side."""
    return df.repartitionByRange(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *order)


def version_path(location: str, version: int) -> str:
    return f"{location}/v={version:08d}"


def write_table(df: DataFrame, location: str, partition_by: list[str] | None = None,
                spread_by: list[str] | None = None, inputs: str = "") -> DataFrame:
    """Write ``df`` whole as the next version of the table at ``location``, commit it, and read it back.

    Readers take the newest committed version, so a stop during the write
    leaves the table as it was, and a rerun replaces what the stop left.
    Rows are range-partitioned and sorted on ``partition_by``, which also names folders, then
    ``spread_by``: few files per folder, a large folder shared by several tasks, and
    narrow value ranges in each file, so that readers skip files.  ``inputs`` is kept with the
    version and says what it was built from.
    """
    spark = df.sparkSession
    version = latest_version(spark, location) + 1
    order = [*(partition_by or []), *(spread_by or [])]
    if order:
        df = (by_folder(df, order) if partition_by else df.repartitionByRange(*order)).sortWithinPartitions(*order)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    path = version_path(location, version)
    writer.parquet(path)
    spark.createDataFrame([(f"{version} {inputs}".strip(),)], "value STRING").coalesce(1).write.mode("append").text(f"{location}/_commits")
    own = _VERSIONS.setdefault(location, [])
    own.append(path)
    _remove(spark, own[:-2])
    del own[:-2]
    return read_folders(spark, df.schema, path)


PART_COMMITS = "part STRING, version INT, note STRING"


class Parts(NamedTuple):
    """Commits of a table kept in parts: the version of each part, the last version, and the note that came with it."""

    versions: dict[str, int]
    last: int
    note: str | None


def committed_parts(spark: SparkSession, location: str) -> Parts:
    """The newest commit of each part: one entry a part, however many rows it has."""
    try:
        commits = spark.read.schema(PART_COMMITS).json(f"{location}/_parts")
    except AnalysisException:
        return Parts({}, 0, None)
    found = commits.groupBy("part").agg(F.max("version").alias("version"), F.max_by("note", "version").alias("note")).collect()
    return Parts({r["part"]: r["version"] for r in found if r["part"] is not None}, max((r["version"] for r in found), default=0),
                 next((r["note"] for r in found if r["part"] is None), None))


def read_parts(spark: SparkSession, location: str, schema: StructType, part: str) -> DataFrame:
    """The table that :func:`replace_parts` keeps at ``location``; without rows if it was never written.

    Parts are chosen by folder name, so replaced rows are never opened.
    """
    current = [f"{version}/{value}" for value, version in committed_parts(spark, location).versions.items()]
    if not current:
        return spark.createDataFrame([], schema)
    rows = read_folders(spark, StructType([*schema.fields, StructField("version", IntegerType())]), f"{location}/rows")
    name = F.coalesce(F.col(part).cast("string"), F.lit(""))
    return rows.where(F.concat_ws("/", "version", name).isin(current)).select(*schema.names)


def replace_parts(df: DataFrame, location: str, part: str, values: list | None, order: list[str] | None = None,
                  note: str | None = None, spread: bool = True) -> DataFrame:
    """Replace the rows whose column ``part`` is one of ``values`` in the table at ``location``; return the whole table.

    Other parts stay as they are, and a value without rows becomes empty; None among the values stands for
    rows without one, and None in place of them for all.  New rows, spread and sorted by ``order``, are
    written under a new version, then one small file commits that version for all its values together
    with ``note``, so a stop leaves the table as it was.  ``spread`` is false for rows that already come
    in ranges of ``part``, which are written as they are.
    """
    spark = df.sparkSession
    before = committed_parts(spark, location)
    version = before.last + 1
    folder = f"{location}/rows/version={version}"
    if values is None or values:
        order = order or df.columns[:2]
        rows = by_folder(df, order).sortWithinPartitions(part, *order) if spread else df
        rows.write.mode("overwrite").partitionBy(part).parquet(folder)
    if values is None:
        written = read_folders(spark, df.select(part).schema, folder).select(F.col(part).cast("string")).distinct()
        names = sorted({*before.versions, *(r[0] or "" for r in written.collect())})
    else:
        names = ["" if v is None else str(v) for v in values]
    commits = [(name, version, None) for name in names] + ([(None, version, note)] if note is not None else [])
    spark.createDataFrame(commits, PART_COMMITS).coalesce(1).write.mode("append").json(f"{location}/_parts")

    # What the replacement before this one made useless goes, as far as this process wrote it.
    own = _PART_VERSIONS.setdefault(location, set())
    _remove(spark, _REPLACED.pop(location, []))
    _REPLACED[location] = [f"{location}/rows/version={before.versions[name]}/{part}={name or '__HIVE_DEFAULT_PARTITION__'}"
                           for name in names if before.versions.get(name) in own]
    own.add(version)
    return read_parts(spark, location, df.schema, part)
