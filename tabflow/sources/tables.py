"""Reading and writing the stored tables with their declared schemas."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.session import job_dir
from tabflow.sources.schemas import SUBSCRIBERS, TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, read with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def table_state(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A short text that changes whenever the files of a stored table do."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = read_table(spark, tables_dir, name).select(file.alias("file")).distinct()
    total = files.agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0]
    return f"{table_path(tables_dir, name)}@{total}"


def read_customer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Customer extracts from CSV files with a header line each, with the table's column types.

    Adds ``file`` and ``malformed``: the raw text of a record that has not one field per
    column or whose numbers or time do not parse, else null.  Text is kept as it is, line
    breaks and outer spaces included; empty fields are null.  Times are UTC.  A record may
    span lines, so one task reads a whole file: deliver large extracts as many files.
    """
    # Charges are read as decimals because "NaN" and "Infinity" count as doubles.
    types = {"MonthlyCharges": "decimal(38,18)"}
    fields = [f"`{f.name}` {types.get(f.name, f.dataType.simpleString())}" for f in SUBSCRIBERS]
    records = spark.read.option("timeZone", "UTC").csv(
        path, schema=", ".join([*fields, "malformed string"]), header=True, multiLine=True, mode="PERMISSIVE",
        columnNameOfCorruptRecord="malformed", escape='"', ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False, timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    )
    return records.withColumn("MonthlyCharges", F.col("MonthlyCharges").cast("double")).withColumn(
        "file", F.col("_metadata.file_path"))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One stored table as a file stream: new files are new rows.

    A table stored as a folder of files is streamed from that folder; a table
    stored as a single file is streamed from its parent folder with a name filter.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def write_snapshot(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new immutable snapshot below ``table_dir`` and return its path.

    Tables without in-place update (registry, runs, experiments, current customers)
    move forward by snapshots: each run writes a fresh folder and readers take the
    newest complete one.  A snapshot is complete once its ``_SUCCESS`` marker exists.
    """
    spark = df.sparkSession
    path = f"{table_dir.rstrip('/')}/snapshot={snapshot_id(spark)}"
    df.write.mode("errorifexists").parquet(path)
    return path


def publish(df: DataFrame, tables_dir: str, name: str) -> DataFrame:
    """Write the next state of table ``name`` as a new snapshot and return what was stored."""
    spark = df.sparkSession
    path = write_snapshot(df, job_dir(spark, f"next-{name}", tables_dir))
    return spark.read.schema(df.schema).parquet(path)


def current_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` after the last committed change, or as stored if there was none."""
    path = _last_change(spark, tables_dir, name)[1]
    if path:
        return spark.read.schema(TABLES[name]).parquet(path)
    if path_exists(spark, table_path(tables_dir, name)):
        return read_table(spark, tables_dir, name)
    return spark.createDataFrame([], TABLES[name])


def change_table(spark: SparkSession, tables_dir: str, name: str, change: Callable[[DataFrame], DataFrame],
                 attempts: int = 20) -> DataFrame:
    """Commit ``change`` of the current state of table ``name`` and return the new state.

    The new state is written first and then claims the next change number by creating that
    number's file, which only one writer can do.  A writer that comes second applies its change
    again, to what the first one committed, so no change is lost.  The storage must refuse to
    create a file that exists, as HDFS does.
    """
    for _ in range(attempts):
        number = _last_change(spark, tables_dir, name)[0]
        path = write_snapshot(change(current_table(spark, tables_dir, name)), f"{_changes_dir(spark, tables_dir, name)}/data")
        fs, file = _file(spark, f"{_changes_dir(spark, tables_dir, name)}/log/{number + 1:012d}")
        try:
            out = fs.create(file, False)
        except Py4JJavaError:
            if fs.exists(file):
                continue
            raise
        out.writeUTF(path)
        out.close()
        return spark.read.schema(TABLES[name]).parquet(path)
    raise RuntimeError(f"{name} was changed by others {attempts} times in a row")


def _changes_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    return job_dir(spark, f"changes-{name}", tables_dir)


def _last_change(spark: SparkSession, tables_dir: str, name: str) -> tuple[int, str | None]:
    """Number of the last committed change and the folder of its rows."""
    log = f"{_changes_dir(spark, tables_dir, name)}/log"
    fs, folder = _file(spark, log)
    numbers = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    if not numbers:
        return 0, None
    last = max(numbers)
    for wait in (0.1, 0.5, 2, 5, None):
        try:
            text = fs.open(_file(spark, f"{log}/{last}")[1])
            try:
                return int(last), text.readUTF()
            finally:
                text.close()
        except Py4JJavaError:  # another writer is just filling it in
            if wait is None:
                raise
            time.sleep(wait)


def _file(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def snapshot_id(spark: SparkSession) -> str:
    """A new id, sortable by time and unique across writers."""
    now = spark.sql("select unix_micros(current_timestamp())").first()[0]
    return f"{now:020d}-{uuid.uuid4().hex[:8]}"


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete snapshot below ``table_dir``, if any."""
    jvm = spark.sparkContext._jvm
    jsc = spark.sparkContext._jsc
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = []
    for status in fs.listStatus(path):
        child = status.getPath()
        if child.getName().startswith("snapshot=") and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
            names.append(child.toString())
    return sorted(names)[-1] if names else None


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
