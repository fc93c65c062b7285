"""Build SCD Type 2 histories of listing versions and link states from repeated observations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from advertmill.operators.current import FETCH_ORDER
from advertmill.operators.ordered import (
    OrderedGroups,
    first_after,
    last_before,
    sum_after,
    sum_before,
)
from advertmill.operators.responses import is_success

ADVERT_FIELDS = ("title", "company", "location", "job_url_direct", "description")


def build_comparison_struct(columns: Sequence[str]) -> Column:
    """Build a struct of listing fields, replacing the description with its SHA-256 to avoid shuffling the text."""
    return struct(
        *(
            unhex(sha2(name, 256)).alias(name) if name == "description" else name
            for name in columns
        )
    )


def changed_fields(new: Column, old: Column, columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two structs, using null-safe equality."""
    return concat_ws(
        ",", *(when(~new[name].eqNullSafe(old[name]), name) for name in columns)
    )


def build_field_versions(listings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the first scrape of each consecutive run in which a listing's `columns` are unchanged.

    Returns id, scraped_at, valid_to, `fields` (see `build_comparison_struct`), the `previous` fields and
    `n_earlier`, the number of earlier versions.
    """
    scrapes = listings.select(
        "id", "scraped_at", build_comparison_struct(columns).alias("fields")
    ).distinct()
    return (
        OrderedGroups.of(scrapes, "id", ["scraped_at"])
        .scan(previous=last_before(col("fields")))
        .where(~col("fields").eqNullSafe(col("previous")))
        .scan(n_earlier=sum_before(lit(1)), valid_to=first_after(col("scraped_at")))
        .rows
    )


def build_listing_versions(listings: DataFrame) -> DataFrame:
    """Return one row per version of a listing's advert fields. `changed` lists the fields updated in that version."""
    fields = col("fields")
    previous = col("previous")
    return build_field_versions(listings, ADVERT_FIELDS).select(
        "id",
        (col("n_earlier") + 1).cast("int").alias("version_no"),
        col("scraped_at").alias("valid_from"),
        "valid_to",
        "fields.title",
        "fields.job_url_direct",
        when(
            previous.isNotNull(), changed_fields(fields, previous, ADVERT_FIELDS)
        ).alias("changed"),
    )


def build_link_state_history(page_snapshots: DataFrame) -> DataFrame:
    """Return one row per run of consecutive responses from a url with the same state, `up` (HTTP 200) or `down`."""
    checks = page_snapshots.where(col("response_code").isNotNull()).select(
        "url", *FETCH_ORDER, when(is_success(), "up").otherwise("down").alias("state")
    )
    runs = (
        OrderedGroups.of(checks, "url", FETCH_ORDER)
        .scan(previous_state=last_before(col("state")), n_later=sum_after(lit(1)))
        .where(~col("state").eqNullSafe(col("previous_state")))
        .scan(
            n_earlier_runs=sum_before(lit(1)),
            next_run=first_after(struct("fetched_at", "n_later")),
        )
    )
    return runs.rows.select(
        "url",
        (col("n_earlier_runs") + 1).alias("interval_no"),
        "state",
        col("fetched_at").alias("valid_from"),
        col("next_run.fetched_at").alias("valid_to"),
        (col("n_later") - coalesce("next_run.n_later", lit(-1))).alias("n_fetches"),
    )
