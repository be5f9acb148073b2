"""AIS position reports and the harbour gazetteer, read under declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.functions.geo import laea_forward

AIS_SCHEMA = T.StructType([
    T.StructField("mmsi", T.LongType()),
    T.StructField("imo_nr", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("date_time_utc", T.TimestampType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("sog", T.DoubleType()),
    T.StructField("cog", T.DoubleType()),
    T.StructField("true_heading", T.LongType()),
    T.StructField("nav_status", T.IntegerType()),
    T.StructField("ship_type", T.IntegerType()),
    T.StructField("vessel_name", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("received_utc", T.TimestampType()),
])

# Columns the trip job cannot run without; the others are carried when present.
AIS_REQUIRED = ("mmsi", "imo_nr", "length", "date_time_utc", "lon", "lat", "sog", "cog")

GAZETTEER_SCHEMA = T.StructType([
    T.StructField("locode", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("port_name", T.StringType()),
])

RENAMES = {"imo_nr": "imo", "date_time_utc": "ts"}

# What stands for a missing value in a report file, besides an empty field.
CSV_NULL_WORDS = ("\\N", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                  "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null")


def _check_columns(found: T.StructType, declared: T.StructType, required) -> None:
    have = {f.name: f.dataType for f in found.fields}
    missing = [c for c in required if c not in have]
    if missing:
        raise ValueError(f"input lacks required columns: {missing}")
    for field in declared.fields:
        t = have.get(field.name)
        if t is None:
            continue
        numeric = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)
        if isinstance(field.dataType, numeric) and not isinstance(t, numeric):
            raise ValueError(f"column {field.name} is {t.simpleString()}, expected a number")
        if isinstance(field.dataType, T.TimestampType) and not isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            raise ValueError(f"column {field.name} is {t.simpleString()}, expected a timestamp")


def present_columns(spark: SparkSession, path: str, schema: T.StructType, required, **options) -> T.StructType:
    """The part of ``schema`` that the Parquet files under ``path`` have.

    The footer read is metadata only; it lets a missing column fail loudly
    instead of coming back as nulls under the declared schema. Columns that the
    input lacks stay out: as nulls they would make every row incomplete.
    """
    found = spark.read.options(**options).parquet(path).schema
    _check_columns(found, schema, required)
    return T.StructType([f for f in schema.fields if f.name in found.names])


def _read_declared(spark: SparkSession, path: str, schema: T.StructType, required) -> DataFrame:
    return spark.read.schema(present_columns(spark, path, schema, required)).parquet(path)


def read_ais_reports(spark: SparkSession, path: str, rename: bool = True, required=AIS_REQUIRED) -> DataFrame:
    """The report columns that the input has, under the declared schema; nothing filtered.

    ``rename`` gives the trip job's names: imo_nr -> imo, date_time_utc -> ts.
    """
    df = _read_declared(spark, path, AIS_SCHEMA, required)
    return df.withColumnsRenamed(RENAMES) if rename else df


def _csv_headers(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Files under a folder ending in .csv, grouped by their header line (the only line read here)."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    groups: dict[str, list[str]] = {}
    files = fs.listFiles(base, True)
    while files.hasNext():
        path = files.next().getPath()
        if not path.getName().endswith(".csv"):
            continue
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
        try:
            header = reader.readLine() or ""
        finally:
            reader.close()
        groups.setdefault(header.strip(), []).append(path.toString())
    return groups


def _csv_value(field: T.StructField) -> Column:
    """A text column as its declared type; missing and unreadable values are null."""
    text = F.col(field.name)
    text = F.when(text.isin("", *CSV_NULL_WORDS), None).otherwise(text)
    if isinstance(field.dataType, (T.LongType, T.IntegerType)):
        return text.try_cast("double").try_cast(field.dataType)
    if isinstance(field.dataType, T.TimestampType):
        return F.try_to_timestamp(text)
    return text.try_cast(field.dataType)


def read_ais_csv(spark: SparkSession, folder: str, rename: bool = True, complete: bool = False) -> DataFrame:
    """Every ``*.csv`` under a report folder (``;`` separated, ``"`` around text that needs it).

    Files are grouped by header line and combined by column name, so columns
    may come in any order and some files may have more of them. A column that a
    file lacks is null in its rows; one that no file has stays out. Every file
    needs the columns of ``AIS_REQUIRED``.

    With ``complete``, rows that miss a value of their own file's columns are
    dropped, which can't be told any more once the files are combined.
    """
    groups = _csv_headers(spark, folder)
    if not groups:
        raise ValueError(f"no .csv files in {folder}")
    parts = []
    for files in groups.values():
        # Text may hold line breaks; such files are read whole, one task each.
        raw = (spark.read.options(header=True, sep=";", quote='"', escape='"', multiLine=True, recursiveFileLookup=True)
               .csv(files))
        missing = [c for c in AIS_REQUIRED if c not in raw.columns]
        if missing:
            raise ValueError(f"report files lack required columns {missing}: {files[0]}")
        part = raw.select(*[_csv_value(f).alias(f.name) for f in AIS_SCHEMA.fields if f.name in raw.columns])
        parts.append(part.dropna() if complete else part)
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return df.withColumnsRenamed(RENAMES) if rename else df


def read_port_names(spark: SparkSession, path: str) -> DataFrame:
    """locode and port_name of every gazetteer row, those without a position included."""
    return _read_declared(spark, path, GAZETTEER_SCHEMA, ("locode", "port_name")).select("locode", "port_name")


def read_gazetteer(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Gazetteer rows with every column present, with EPSG:3035 x, y.

    locode is kept exactly as stored (a trailing blank stays); a repeated row
    stays repeated.
    """
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        missing = [c for c in ("locode", "lon", "lat") if c not in raw.columns]
        if missing:
            raise ValueError(f"gazetteer lacks required columns: {missing}")
        df = raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name)
                          for f in GAZETTEER_SCHEMA.fields if f.name in raw.columns])
    else:
        df = _read_declared(spark, path, GAZETTEER_SCHEMA, ("locode", "lon", "lat"))
    df = df.dropna(how="any")
    x, y = laea_forward(F.col("lon"), F.col("lat"))
    return df.select("locode", "lon", "lat", x.alias("x"), y.alias("y"))
