"""File formats the jobs write and read back: JSON lines, JSON snapshot
objects, headed CSV and edit-script text parts.

Every writer is a distributed Spark write (one file per partition); every
reader applies a declared schema. A snapshot that must be one JSON object is
written one member per line, sorted, with the braces and commas placed on the
first and last members, so the part files concatenated in name order are a
single valid object, and reading it back is a parallel line parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# ---------------------------------------------------------------- JSON lines

def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any storage that Spark reads."""
    jvm = spark._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(place)


def append_jsonl(df: DataFrame, path: str) -> None:
    """Append rows as JSON lines; non-ASCII text is written as itself and
    null fields are kept."""
    df.write.mode("append").option("ignoreNullFields", "false").json(path)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with a declared schema; blank lines are skipped."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


# ---------------------------------------------------------------- JSON objects

def _member(key: Column, value: Column) -> Column:
    """'"key":value' with JSON escaping."""
    obj = F.to_json(F.map_from_arrays(F.array(key), F.array(value)))
    return F.substring(obj, F.lit(2), F.char_length(obj) - 2)


def write_json_object(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write a key -> value table as one JSON object spread over sorted lines."""
    bounds = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    spark = df.sparkSession
    if bounds["n"] == 0:
        spark.createDataFrame([("{}",)], "value string").write.text(path)
        return
    k = F.col(key)
    line = F.concat(F.when(k == F.lit(bounds["lo"]), F.lit("{")).otherwise(F.lit(",")),
                    _member(k, F.col(value)),
                    F.when(k == F.lit(bounds["hi"]), F.lit("}")).otherwise(F.lit("")))
    df.orderBy(key).select(line.alias("value")).write.text(path)


def read_json_object(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Read an object written by ``write_json_object`` back into rows."""
    lines = spark.read.text(path)
    member = F.regexp_replace(F.regexp_replace(F.col("value"), r"^[{,]", ""), r"}$", "")
    parsed = lines.select(F.from_json(F.concat(F.lit("{"), member, F.lit("}")),
                                      T.MapType(T.StringType(), T.StringType())).alias("_m"))
    return parsed.select(F.explode("_m").alias(key, value))


def write_json_array(df: DataFrame, order: str, path: str) -> None:
    """Rows as one JSON array of objects spread over lines sorted by ``order``
    (unique): '[' opens the first element and ']' closes the last."""
    b = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    spark = df.sparkSession
    if b["n"] == 0:
        spark.createDataFrame([("[]",)], "value string").write.text(path)
        return
    k = F.col(order)
    line = F.concat(F.when(k == F.lit(b["lo"]), F.lit("[")).otherwise(F.lit(",")),
                    F.to_json(F.struct(*[F.col(c) for c in df.columns])),
                    F.when(k == F.lit(b["hi"]), F.lit("]")).otherwise(F.lit("")))
    df.orderBy(order).select(line.alias("value")).write.text(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    lines = spark.read.text(path).where(F.col("value") != "[]")
    body = F.regexp_replace(F.regexp_replace(F.col("value"), r"^[\[,]", ""), r"]$", "")
    return lines.select(F.from_json(body, schema).alias("r")).select("r.*")


_BOOKS_OPEN = '{"books":['
_URLS_OPEN = '],"scraped_urls":['
_CLOSE = "]}"


def write_progress(records: DataFrame, order: str, urls: DataFrame, path: str) -> None:
    """The progress snapshot {"books": [...], "scraped_urls": [...]} as sorted
    lines: framing lines, then one record or URL per line."""
    spark = records.sparkSession
    first_rec = records.agg(F.min(order)).first()[0]
    first_url = urls.agg(F.min("url")).first()[0]
    rec_json = F.to_json(F.struct(*[F.col(c) for c in records.columns]))
    recs = records.select(F.lit(1).alias("_s"), F.col(order).cast("string").alias("_k"),
                          F.col(order).cast("long").alias("_n"),
                          F.concat(F.when(F.col(order) == F.lit(first_rec), F.lit("")).otherwise(F.lit(",")),
                                   rec_json).alias("value"))
    url_json = F.to_json(F.array(F.col("url")))
    url_lines = urls.select(F.lit(3).alias("_s"), F.col("url").alias("_k"), F.lit(0).cast("long").alias("_n"),
                            F.concat(F.when(F.col("url") == F.lit(first_url), F.lit("")).otherwise(F.lit(",")),
                                     F.substring(url_json, F.lit(2), F.char_length(url_json) - 2)).alias("value"))
    frame = spark.createDataFrame([(0, "", 0, _BOOKS_OPEN), (2, "", 0, _URLS_OPEN), (4, "", 0, _CLOSE)],
                                  "_s int, _k string, _n long, value string")
    allx = frame.unionByName(recs).unionByName(url_lines)
    allx.orderBy("_s", "_n", "_k").select("value").write.text(path)


def read_progress(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(records, urls) of a progress snapshot."""
    lines = spark.read.text(path).where(~F.col("value").isin(_BOOKS_OPEN, _URLS_OPEN, _CLOSE))
    body = F.regexp_replace(F.col("value"), "^,", "")
    recs = lines.where(body.startswith("{")).select(F.from_json(body, schema).alias("r")).select("r.*")
    urls = lines.where(body.startswith('"')).select(
        F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(T.StringType()))[0].alias("url"))
    return recs, urls


# ---------------------------------------------------------------- CSV

def write_headed_csv(df: DataFrame, path: str, crlf: bool = False) -> None:
    """Headed CSV, all strings, quotes doubled, fields with separators,
    quotes or newlines quoted, whitespace kept."""
    w = (df.select(*[F.col(c).cast("string") for c in df.columns]).write
         .option("header", "true").option("quote", '"').option("escape", '"')
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if crlf:
        w = w.option("lineSep", "\r\n")
    w.csv(path)


# CSV holds no nulls: an empty field, quoted or not, reads back as ''. The
# null marker is set to a character that never occurs in the text.
_NO_NULL = "\u0000"


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Headed CSV back as strings ('' for empty fields); with ``schema`` the
    columns are typed by position, without it every header becomes a string
    column by name."""
    r = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
         .option("nullValue", _NO_NULL).option("emptyValue", "")
         .option("multiLine", "true").option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false"))
    if schema is not None:
        r = r.schema(schema)
    return r.csv(path)


# ---------------------------------------------------------------- edit scripts

def write_script_parts(lines: DataFrame, path: str, groups: tuple[str, ...] = ()) -> None:
    """One text file per part (folders ``[group=G/]part=N``), lines in
    line_no order."""
    keys = [*groups, "part"]
    (lines.repartition(*keys).sortWithinPartitions(*keys, "line_no")
     .select(*keys, F.col("line").alias("value")).write.partitionBy(*keys).text(path))
