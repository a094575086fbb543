"""Delivered CSV files, and Parquet and Avro copies of the clean readings.

Raw deliveries are gzip-compressed ';'-separated text with a header line. The clean readings are
kept as typed columnar copies so that analyses never parse text again: Parquet (zstd) for
analysis, Avro for row-oriented exchange, and a Parquet layout partitioned by department and year
whose reads skip every sub-folder outside the requested departments and years.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.operators.cleaning import CLEAN_READINGS_SQL, normalize_readings
from heatwatch.operators.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, DECLARED_RAW_SCHEMA, REQUIRED_RAW_COLUMNS
from heatwatch.sources.workspace import scratch_folder

CSV_OPTIONS = {"sep": ";", "header": "true", "inferSchema": "false", "enforceSchema": "false"}

# Spark's Avro file format, addressed by class so that no short-name registration is needed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Larger than any file, so that files are neither split nor packed into one task.
ONE_FILE_PER_TASK = str(1 << 50)

# Files opened at the same time to read their headers.
FILES_OPEN = 16

PARQUET_CODEC = "zstd"
PARQUET_FILES = 4
AVRO_FILES = 8


def read_delivered_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw lines of delivered files: every value as text, bound to its file's own header names.

    Files may order their columns differently or have further ones. Those with the same header are
    read together; a file that lacks a required column, or has no line at all, fails the read. An
    empty field reads as null. gzip files are decompressed on read, one task per file. Lines carry the
    source_file and received_at of their file, or else its name and time of change.
    """
    parts = [
        _with_delivery(require_columns(spark.read.options(**CSV_OPTIONS).csv([unquote(f) for f in header.files]), header.files))
        for header in delivered_headers(spark, path).collect()
    ]
    if not parts:
        raise ValueError(f"no delivered files in {path}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _whole_file_reader(spark: SparkSession) -> SparkSession:
    """A session whose tasks read one whole file each."""
    reader = spark.newSession()
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        reader.conf.set(f"spark.sql.files.{setting}", ONE_FILE_PER_TASK)
    return reader


def delivered_headers(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The different header lines of delivered files, each with its files; null for those without any line.

    The files are opened from here, several at a time, and closed after their first lines. A Spark job would
    decompress them to the end, since a Python task that stops early is still sent the rest of its input.
    Files of no bytes are left out, as Spark's readers do.
    """
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    headers: dict[str | None, list[str]] = {}
    with ThreadPoolExecutor(FILES_OPEN) as pool:
        for file, lines in pool.map(lambda file: (file, _first_line(spark, conf, file)), sorted(spark.read.text(path).inputFiles())):
            for line in lines:
                headers.setdefault(line, []).append(file)
    rows = [{"value": line, "files": headers[line]} for line in sorted(headers, key=lambda line: (line is not None, line))]
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema({"value": pa.string(), "files": pa.list_(pa.string())})))


def _first_line(spark: SparkSession, conf: JavaObject, file: str) -> list[str | None]:
    """The first line of a file that isn't blank, or else None; nothing for a file of no bytes.

    It is read by way of Hadoop, so from any store and with any compression that Spark reads.
    """
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    store = path.getFileSystem(conf)
    if not store.getFileStatus(path).getLen():
        return []
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    stream = store.open(path)
    try:
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        lines = iter(jvm.java.io.BufferedReader(text).readLine, None)
        return [next((line for line in (x.removeprefix("\ufeff") for x in lines) if line.strip()), None)]
    finally:
        stream.close()


def _with_delivery(raw: DataFrame) -> DataFrame:
    if "source_file" not in raw.columns:
        escaped = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
        raw = raw.select("*", F.url_decode(escaped).alias("source_file"), F.col("_metadata.file_modification_time").alias("changed_at"))
    else:
        raw = raw.select("*", F.col("_metadata.file_modification_time").alias("changed_at"))
    received = "received_at" if "received_at" in raw.columns else "changed_at"
    return raw.withColumn("received_at", F.col(received).cast("timestamp_ntz")).drop("changed_at")


def require_columns(raw: DataFrame, files: Sequence[str] = (), required: Iterable[str] = REQUIRED_RAW_COLUMNS) -> DataFrame:
    """Fail when a required column is absent, rather than reading another column in its place."""
    missing = [c for c in required if c not in raw.columns]
    if missing:
        raise ValueError(f"delivered files lack required columns: {', '.join(missing)} {' '.join(files[:3])}".rstrip())
    return raw


def with_declared_schema(raw: DataFrame) -> DataFrame:
    """The nine declared raw columns, selected by name from however wide a line is, as text."""
    require_columns(raw)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DECLARED_RAW_SCHEMA.fields])


def ingest_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Delivered CSV files to clean readings (see normalize_readings); repeated lines kept."""
    return normalize_readings(with_declared_schema(read_delivered_csv(spark, path)))


def store_readings(df: DataFrame) -> str:
    """Store df as a compressed columnar copy, one part per task, in a new scratch folder; returns the folder."""
    path = scratch_folder(df.sparkSession, "readings")
    df.write.option("compression", PARQUET_CODEC).parquet(path)
    return path


def _files(df: DataFrame, files: int | None, stored: str | None = None) -> DataFrame:
    """Spread rows over `files` output files without narrowing the stages before the write.

    Parsing and cleaning run in as many tasks as the input has and store a compressed columnar copy, of
    which each output file takes whole parts: far fewer bytes than the rows themselves, were they sent to
    `files` tasks. Only a copy in fewer parts than `files` is dealt out row by row. None writes one file per task.
    `stored` is the folder in which store_readings has put df already.
    """
    if files is None:
        return df
    parts = _whole_file_reader(df.sparkSession).read.schema(df.schema).parquet(stored or store_readings(df))
    return parts.coalesce(files) if len(parts.inputFiles()) >= files else parts.repartition(files)


def write_parquet(df: DataFrame, path: str, files: int | None = PARQUET_FILES, stored: str | None = None) -> None:
    """Replace the folder's contents with df as zstd Parquet in `files` files."""
    _files(df, files, stored).write.mode("overwrite").option("compression", PARQUET_CODEC).parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_avro(df: DataFrame, path: str, files: int | None = AVRO_FILES, stored: str | None = None) -> None:
    """Replace the folder's contents with df as Avro (default codec) in `files` files."""
    _files(df, files, stored).write.mode("overwrite").format(AVRO_FORMAT).save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


def _ingested(spark: SparkSession, csv_path: str | list[str], stored: str | None) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(stored) if stored else ingest_csv(spark, csv_path)


def convert_to_parquet(
    spark: SparkSession, csv_path: str | list[str], out_path: str, files: int | None = PARQUET_FILES, stored: str | None = None
) -> DataFrame:
    """Ingest delivered files, store the clean readings as Parquet and return the copy read back.

    For several copies of the same files, ingest them once and give as `stored` where store_readings
    has put the result: the text is then not read again.
    """
    write_parquet(_ingested(spark, csv_path, stored), out_path, files, stored)
    return read_parquet(spark, out_path)


def convert_to_avro(
    spark: SparkSession, csv_path: str | list[str], out_path: str, files: int | None = AVRO_FILES, stored: str | None = None
) -> DataFrame:
    """Ingest delivered files, store the clean readings as Avro and return the copy read back.

    `stored` as in convert_to_parquet.
    """
    write_avro(_ingested(spark, csv_path, stored), out_path, files, stored)
    return read_avro(spark, out_path)


def parquet_roundtrip(clean: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Store clean readings as Parquet and read them back; nulls, NaN and repeats survive."""
    write_parquet(clean, path, files)
    return read_parquet(clean.sparkSession, path)


def avro_roundtrip(clean: DataFrame, path: str, files: int | None = AVRO_FILES) -> DataFrame:
    """Store clean readings as Avro and read them back; nulls, NaN and repeats survive."""
    write_avro(clean, path, files)
    return read_avro(clean.sparkSession, path)


PARTITION_COLUMNS = ["departement", "year"]


def write_partitioned(clean: DataFrame, path: str) -> None:
    """Store clean readings as zstd Parquet with one sub-folder per (departement, year).

    Rows are first clustered on the partition columns so each task writes few sub-folders and
    each sub-folder gets few files; a department and year with very many rows is split over several
    tasks. A null year lands in Spark's default partition folder.
    """
    (
        clean.hint("rebalance", *map(F.col, PARTITION_COLUMNS))
        .write.mode("overwrite")
        .option("compression", PARQUET_CODEC)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def read_partitioned(
    spark: SparkSession,
    path: str,
    departements: Iterable[str] = ("13",),
    year_from: int = 2000,
    year_to: int = 2024,
) -> DataFrame:
    """Clean readings of the given departments and inclusive year range from the partitioned copy.

    The declared schema keeps departement as text ('01' stays '01') and year as int; the filters
    on partition columns prune the listing to the matching sub-folders, so other departments and
    years are never opened. Null years never match. Columns come back in clean-reading order.
    """
    return (
        spark.read.schema(CLEAN_SCHEMA)
        .parquet(path)
        .where(F.col("departement").isin(list(departements)) & F.col("year").between(year_from, year_to))
        .select(*CLEAN_COLUMNS)
    )


def heat_report(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The four report answers over stored clean readings, in one table ordered by section.

    section names the answer (heat_frequency_by_decade, hot_hourly_readings,
    longest_heatwave_by_department, top_hottest_days), whose rows keep their order and fill its own
    columns; the others are null. The scan of the stored copy reads only the columns each needs.
    """
    from heatwatch.operators import daily, episodes, summaries

    answers = {
        "hot_hourly_readings": summaries.hot_hourly_readings(readings),
        "heat_frequency_by_decade": summaries.heat_frequency_by_decade(readings),
        "longest_heatwave_by_department": episodes.longest_heatwave_by_department(
            episodes.heatwave_episodes(episodes.heatwave_days(daily.daily_station_extremes(readings), thresholds))
        ),
        "top_hottest_days": summaries.top_hottest_days(daily.daily_department_max(readings)),
    }
    parts = [df.select(F.lit(name).alias("section"), "*") for name, df in answers.items()]
    report = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    hottest = [F.desc("temperature_c"), F.desc("temperature_max_c")]
    return report.orderBy("section", *hottest, "decennie", "timestamp", "date", "departement", "station_id")


def format_figures(copies: dict[str, DataFrame], threshold: float = 35.0) -> DataFrame:
    """Per copy of the clean readings: row count and number of distinct dates above threshold.

    Both figures come from one aggregate per copy, so each copy is scanned once. A null date of
    a hot reading counts as one date: the distinct count runs over struct(date), which is never
    null itself.
    """
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("nb_releves"),
            F.count_distinct(
                F.when(F.col("t_c") > threshold, F.struct(F.to_date("timestamp").alias("d")))
            ).alias("nb_jours_t_sup_35"),
        ).select(F.lit(name).alias("format"), "nb_releves", "nb_jours_t_sup_35")
        for name, df in copies.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect), over a view named hourly_raw.
CSV_DECLARED_SCHEMA_SQL = "SELECT NUM_POSTE, NOM_USUEL, LAT, LON, ALTI, AAAAMMJJHH, T, TN, TX FROM hourly_raw"

PARQUET_PARTITIONED_SCAN_SQL = f"""
SELECT * FROM ({CLEAN_READINGS_SQL}) WHERE departement IN ('13') AND "year" BETWEEN 2000 AND 2024
"""
