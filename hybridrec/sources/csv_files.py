"""CSV input and output in the common dialect: one header row, double quotes
around fields that hold commas or quotes, quotes doubled inside, white space
kept as is, and an empty field for a null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec import schemas
from hybridrec.functions.ids import parse_id

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Columns of an exported recommendation list, in file order.
EXPORT_COLUMNS = ["user_id", "item_id", "rating", "title", "genres", "algo"]

# Stands for empty quotes while a file is read; Spark takes them for a null otherwise.
_EMPTY = "\x01empty\x01"


def read_csv(spark: SparkSession, path: str, schema, multi_line: bool = False, **options: str) -> DataFrame:
    """Read a CSV file or folder with a declared schema.

    ``multi_line`` allows line breaks inside quotes; each file is then read by one task.
    """
    return spark.read.options(**CSV_OPTIONS).options(multiLine=multi_line, **options).schema(schema).csv(path)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ratings from CSV.  Ids are read as text so that '17.0' is accepted as 17."""
    text = read_csv(spark, path, "user_id string, item_id string, rating double, ts string")
    return text.select(parse_id(F.col("user_id")).alias("user_id"), parse_id(F.col("item_id")).alias("item_id"),
                       "rating", F.col("ts").try_cast("bigint").alias("ts"))


def read_items_csv(spark: SparkSession, path: str) -> DataFrame:
    """The catalog from CSV; an empty field is null, and empty quotes are empty text."""
    rows = read_csv(spark, path, schemas.MOVIES, multi_line=True, emptyValue=_EMPTY)
    return rows.replace(_EMPTY, "", ["title", "genres"])


def write_csv(df: DataFrame, path: str, order_by: list[str], columns: list[str], mode: str = "errorifexists") -> None:
    """Write ``columns`` as CSV text in the global order of ``order_by``, with one header row in all.

    The text is spread over part files, however large it is: the header opens
    the first one, and the parts in the order of their names make up one file.
    """
    rows = df.select(F.lit(1).alias("__part"), F.struct(*order_by).alias("__key"), *(F.col(c).cast("string") for c in columns))
    names = df.sparkSession.range(1).select(F.lit(0).alias("__part"), F.lit(None).cast(rows.schema["__key"].dataType).alias("__key"),
                                            *(F.lit(c).alias(c) for c in columns))
    (names.unionByName(rows).orderBy("__part", "__key").select(*columns).write.mode(mode)
     .options(**CSV_OPTIONS | {"header": "false"}).option("emptyValue", "").option("nullValue", "").csv(path))


def write_recommendations_csv(recs: DataFrame, path: str, extra_keys: list[str] | None = None,
                              mode: str = "errorifexists") -> None:
    """Export recommendations: collaborative ('ALS') rows before content ('CB') rows, each
    user's rows in rank order, an empty field for a null score, one header row (see :func:`write_csv`)."""
    extra = extra_keys or []
    write_csv(recs, path, ["algo", *extra, "user_id", "rank"], [*extra, *(c for c in EXPORT_COLUMNS if c not in extra)], mode)
