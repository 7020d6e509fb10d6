"""Line-oriented inputs: the tab-separated follower dump and the post-metadata JSON lines.

Both arrive as one text line per record. A reader returns a single ``line`` column
(``spark.read.text``) and the parsers below turn lines into typed rows with a declared schema,
so no inference pass runs over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from followcast.functions.columns import INTEGER_TEXT, int_from_text
from followcast.session import spread

FOLLOWER_SCHEMA = T.StructType(
    [
        T.StructField("creator_id", T.LongType()),
        T.StructField("follower_count", T.LongType()),
        T.StructField("following_count", T.LongType()),
        T.StructField("updated_ms", T.LongType()),
    ]
)

# JSON keys of a post record, read as text so that a value of another type spoils its own field only;
# other keys (Content, Tags) are ignored.
POST_JSON_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("EventId", "UserId", "Type", "EventTime", "Visible")]
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines of a file or folder as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def _marked(malformed):
    """Whether a line is unusable, its text if so, and a digest that tells different lines apart.

    Repeats are found by the digest, so rows need not carry the text of usable lines.
    """
    return malformed.alias("malformed"), F.when(malformed, F.col("line")).alias("line"), F.sha2("line", 256).alias("digest")


def follower_rows(lines: DataFrame) -> DataFrame:
    """Each follower-dump line as typed columns, with ``malformed``, ``line`` (of malformed ones) and ``digest``.

    A field that is missing, not an integer or beyond 64 bits is null; a line whose first field is not an
    integer is malformed. Later fields are ignored and negative counts are kept as given.
    """
    fields = F.split(F.col("line"), "\t")
    typed = [int_from_text(F.get(fields, i)).alias(f.name) for i, f in enumerate(FOLLOWER_SCHEMA.fields)]
    return lines.select(*typed, *_marked(~F.get(fields, 0).rlike(INTEGER_TEXT)))


def post_rows(lines: DataFrame) -> DataFrame:
    """Each post line as typed columns, with ``malformed``, ``line`` (of malformed ones) and ``digest``.

    A missing key, a JSON null and a value of another type give null; a line that is not one valid JSON
    object is malformed.
    """
    # A parser stops where the first value ends. As an element before a known last one, the line must
    # be a value from end to end.
    listed = F.concat(F.lit("["), F.col("line"), F.lit(',{"EventId":"end"}]'))
    found = F.from_json(listed, T.ArrayType(POST_JSON_SCHEMA), _STRICT_JSON)
    # Unpacked from an array, so that each line is parsed once, and no filter takes the parsing elsewhere.
    rows = lines.select("line", F.explode(F.array(found)).alias("found")).select("line", "found", F.get("found", F.lit(0)).alias("r"))
    whole = (F.size("found") == 2) & F.get("found", F.lit(1))["EventId"].eqNullSafe("end") & F.col("r").isNotNull()
    visible = F.when(F.col("r.Visible").isin("true", "false"), F.col("r.Visible") == "true")
    return rows.select(
        int_from_text("r.EventId").alias("post_id"),
        int_from_text("r.UserId").alias("creator_id"),
        int_from_text("r.Type").alias("post_type"),
        int_from_text("r.EventTime").alias("post_time"),
        visible.alias("visible"),
        *_marked(~F.coalesce(whole, F.lit(False))),
    )


def parse_follower_lines(lines: DataFrame) -> DataFrame:
    """Typed rows from follower-dump lines ``creator_id<TAB>followers<TAB>following<TAB>updated_ms``.

    Identical repeated lines count once; malformed ones and ids beyond 64 bits are dropped.
    """
    return follower_rows(lines).where(~F.col("malformed") & F.col("creator_id").isNotNull()).distinct().drop("malformed", "line", "digest")


def parse_post_lines(lines: DataFrame, keep_malformed: bool = False) -> DataFrame:
    """Typed post rows from JSON lines; identical repeated lines count once.

    Output columns: ``post_id, creator_id, post_type, post_time, visible``. Malformed lines are
    dropped, or, with ``keep_malformed``, kept with a ``malformed`` flag and their text for a
    quarantine table. Lines are dealt out first, as parsing one costs far more than reading it.
    """
    rows = post_rows(spread(lines, "line"))
    if keep_malformed:
        return rows.distinct().drop("digest")
    return rows.where(~F.col("malformed")).distinct().drop("malformed", "line", "digest")
