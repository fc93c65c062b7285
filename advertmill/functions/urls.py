"""URL parsing helpers. Logs can contain malformed URLs, so these use string operations that never raise."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_extract, substring_index


def is_http_url(url: Column) -> Column:
    """Check whether the URL starts with `http://` or `https://` (case-sensitive)."""
    return url.startswith("http://") | url.startswith("https://")


def host_of(url: Column) -> Column:
    """Extract the lowercase host, including any port. Return an empty string if the URL has no `://`."""
    return lower(regexp_extract(url, r"://([^/?#]*)", 1))


def page_of(url: Column) -> Column:
    """Strip the query string and fragment from the URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)
