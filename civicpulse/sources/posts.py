"""Reading the stored post collection.

The collection is read with an explicit schema, so nothing is inferred and
Spark reads only the columns a job uses.  The storage format is a parameter:
Parquet, JSON, ORC, or any Spark data source such as a document-store
connector when its package is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPLY_TO = T.ArrayType(T.StructType([
    T.StructField("screen_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("id", T.StringType()),
]))

# Every stored field of a post, in stored order.
POSTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("conversation_id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("mentions", T.ArrayType(T.StringType())),
    T.StructField("urls", T.ArrayType(T.StringType())),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("replies_count", T.LongType()),
    T.StructField("retweets_count", T.LongType()),
    T.StructField("likes_count", T.LongType()),
    T.StructField("retweet", T.BooleanType()),
    T.StructField("link", T.StringType()),
    T.StructField("reply_to", REPLY_TO),
    T.StructField("partei", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

# The fields the scoring job reads.
SCORING_FIELDS = ("id", "created_at", "tweet", "partei")


def schema_of(fields) -> T.StructType:
    return T.StructType([POSTS_SCHEMA[f] for f in fields])


def read_posts(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType = POSTS_SCHEMA, **options) -> DataFrame:
    """The stored posts at ``path`` with an explicit schema."""
    return spark.read.format(fmt).schema(schema).options(**options).load(path)


def register_tweets_view(posts: DataFrame, name: str = "tweets") -> str:
    """Expose the collection to SQL in this session under ``name``."""
    posts.createOrReplaceTempView(name)
    return name


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
