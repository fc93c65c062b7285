"""Jobs that build the advert components for each current listing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, posexplode

from advertmill import settings
from advertmill.functions import formatting, job_markup
from advertmill.functions.text import is_non_empty
from advertmill.operators.adverts import draft_requests, postable, with_treatments
from advertmill.operators.copy_editing import copy_edit
from advertmill.operators.current import get_latest_job_html, current_listings
from advertmill.operators.masking import mask_company_names
from advertmill.sources.tables import read_table

_JSONLD_VALIDATION_SCHEMA = (
    "title STRING, description STRING, datePosted DATE, validThrough DATE, "
    "hiringOrganization STRUCT<name: STRING>, "
    "jobLocation STRUCT<address: STRUCT<addressLocality: STRING, addressRegion: STRING>>"
)


def clean_descriptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Strip dividers, symbols and extra whitespace from each description for use in search engine markup."""
    cleaned = job_markup.clean_description(col("description"))
    return _read_current_listings(spark, input_dir).select(
        "id", cleaned.alias("clean_description")
    )


def listing_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each free-text location into the postal address required by JobPosting markup."""
    address = job_markup.postal_address(col("location"))
    return (
        _read_current_listings(spark, input_dir)
        .withColumn("address", address)
        .select(
            "id",
            col("address.addressLocality").alias("city"),
            col("address.addressRegion").alias("region"),
            col("address.addressCountry").alias("country"),
            job_markup.compact_json(col("address")).alias("address"),
        )
    )


def job_posting_jsonld(
    spark: SparkSession,
    input_dir: str,
    *,
    run_time: datetime = settings.RUN_TIME,
    publisher: str = settings.PUBLISHER,
) -> DataFrame:
    """Return each listing's JobPosting JSON-LD script and the fields a search engine would parse from it."""
    script = col("google_ad_scripts")
    return (
        _read_current_listings(spark, input_dir)
        .select(
            "id",
            job_markup.job_posting_script(run_time, publisher).alias(
                "google_ad_scripts"
            ),
        )
        .withColumn(
            "parsed",
            from_json(job_markup.script_json(script), _JSONLD_VALIDATION_SCHEMA),
        )
        .select(
            "id",
            script,
            "parsed.title",
            "parsed.description",
            col("parsed.hiringOrganization.name").alias("company"),
            col("parsed.jobLocation.address.addressLocality").alias("city"),
            col("parsed.jobLocation.address.addressRegion").alias("region"),
            col("parsed.datePosted").alias("date_posted"),
            col("parsed.validThrough").alias("valid_through"),
        )
    )


def post_payloads(
    spark: SparkSession,
    input_dir: str,
    *,
    run_time: datetime = settings.RUN_TIME,
    publisher: str = settings.PUBLISHER,
    preamble: str = settings.PREAMBLE,
) -> DataFrame:
    """Build the create-draft payload for each listing that has an employer link and LLM-formatted HTML."""
    formatted_listings = _read_current_listings(spark, input_dir).join(
        get_latest_job_html(read_table(spark, input_dir, "format_replies")), "id"
    )
    return draft_requests(postable(formatted_listings), run_time, publisher, preamble)


def anonymized_descriptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the employer's own name in each description with "the hiring company"."""
    anonymized = formatting.anonymize_company(col("description"), col("company"))
    return (
        _read_current_listings(spark, input_dir)
        .withColumn("hidden", anonymized)
        .select("id", col("hidden.text").alias("anonymized"), "hidden.n_replaced")
    )


def mask_any_company_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mask all company names in each description, including short forms and names of other companies."""
    return mask_company_names(_read_current_listings(spark, input_dir))


def advert_copy_edit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correct spelling, grammar and punctuation in each description without changing its meaning."""
    return copy_edit(_read_current_listings(spark, input_dir))


def description_html(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each Markdown-like description into an HTML fragment of headings, lists and paragraphs."""
    body_html = formatting.description_to_html(col("description"))
    return _read_current_listings(spark, input_dir).select(
        "id", body_html.alias("body_html")
    )


def advert_headers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each advert's header from its title and location, omitting the country."""
    listings = _read_current_listings(spark, input_dir).withColumn(
        "place", formatting.format_location(col("location"))
    )
    return listings.select(
        "id",
        "place",
        formatting.format_advert_header(col("title"), col("place")).alias("header"),
    )


def treatment_insertion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Insert the treatment messages after the qualifications list in each formatted advert that lacks them."""
    job_html = col("job_html")
    adverts = get_latest_job_html(read_table(spark, input_dir, "format_replies"))
    untreated_adverts = adverts.where(
        is_non_empty(job_html) & ~job_html.contains('id="treat')
    )
    treated_adverts = with_treatments(
        untreated_adverts, job_html, read_table(spark, input_dir, "treatments")
    )
    return treated_adverts.withColumnRenamed("id", "listing_id")


def qualification_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode each qualifications section into one row per requirement, with its minimum years of experience."""
    items = posexplode(formatting.qualification_list(col("description")))
    min_years = formatting.years_asked(col("item"))
    return (
        _read_current_listings(spark, input_dir)
        .select("id", items.alias("place", "item"))
        .select(
            "id",
            (col("place") + 1).alias("item_no"),
            "item",
            min_years.alias("min_years"),
        )
    )


def _read_current_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    return current_listings(read_table(spark, input_dir, "listings"))
