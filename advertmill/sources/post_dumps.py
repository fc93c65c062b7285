"""Read dumps of the site's paginated API. Each page is a JSON array of nested posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    forall,
    from_json,
    inline,
    json_array_length,
    lit,
    raise_error,
    size,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from advertmill.functions.text import bind
from advertmill.sources.schemas import SCHEMAS


def read_posts(
    spark: SparkSession,
    path: str,
    page_per_file: bool = False,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Read nested posts from dumps with one page per line, or one per file if `page_per_file` is set.

    A malformed page fails the query with its file name, since treating it as empty would silently exclude its
    posts from the sweep. To skip such pages, set `skip_unreadable` and list them with `find_malformed_pages`.
    """
    posts = col("posts")
    if not skip_unreadable:
        posts = coalesce(
            posts, raise_error(concat(lit("unreadable post dump in "), "source_file"))
        )
    return _read_pages(spark, path, page_per_file).select(inline(posts))


def find_malformed_pages(
    spark: SparkSession, path: str, page_per_file: bool = False
) -> DataFrame:
    """Return pages (source_file, text) that are truncated or contain an error message or a post without an id."""
    return (
        _read_pages(spark, path, page_per_file)
        .where(col("posts").isNull())
        .drop("posts")
    )


def _read_pages(spark: SparkSession, path: str, page_per_file: bool) -> DataFrame:
    text = col("value")
    parsed = from_json(text, ArrayType(StructType.fromDDL(SCHEMAS["posts"])))

    def null_if_invalid(posts):
        is_complete = json_array_length(text) == size(posts)
        return when(
            is_complete & forall(posts, lambda post: post["id"].isNotNull()), posts
        )

    return spark.read.text(path, wholetext=page_per_file).select(
        col("_metadata.file_path").alias("source_file"),
        text.alias("text"),
        bind(parsed, null_if_invalid).alias("posts"),
    )
