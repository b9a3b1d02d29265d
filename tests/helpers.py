"""Small builders for test inputs."""

from pyspark.sql import DataFrame, SparkSession

from civicpulse.sources.posts import POSTS_SCHEMA

POST_FIELDS = [f.name for f in POSTS_SCHEMA.fields]


def make_posts(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Posts with every stored column; unspecified fields are null or empty lists."""
    full = []
    for r in rows:
        d = {f: None for f in POST_FIELDS}
        d.update({"mentions": [], "urls": [], "hashtags": [], "reply_to": []})
        d.update(r)
        full.append(tuple(d[f] for f in POST_FIELDS))
    return spark.createDataFrame(full, POSTS_SCHEMA)


def lexicon(spark: SparkSession, entries: list[tuple]) -> DataFrame:
    return spark.createDataFrame([(t, p, "de", "manual") for t, p in entries],
                                 "token string, polarity int, lang string, source string")


def contractions(spark: SparkSession, entries: dict) -> DataFrame:
    return spark.createDataFrame([(k, v, "de") for k, v in entries.items()],
                                 "token string, expansion array<string>, lang string")


def approx(a, b, tol=1e-6):
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
