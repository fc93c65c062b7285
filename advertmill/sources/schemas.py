"""Declared schemas for all input tables. Timestamps are timezone-naive and represent UTC."""

SCHEMAS = {
    # User-entered search requests.
    "searches": "search_id BIGINT, occupation STRING, since_text STRING, location STRING",
    # The message for each experiment arm, as an HTML fragment.
    "treatments": "treatment_group BIGINT, message STRING",
    # Job board exports, one row per scrape of a listing.
    "listings": (
        "id STRING, site STRING, title STRING, company STRING, location STRING, date_posted DATE, "
        "job_url_direct STRING, description STRING, job_type STRING, is_remote BOOLEAN, "
        "pay_interval STRING, min_amount DOUBLE, max_amount DOUBLE, scraped_at TIMESTAMP_NTZ"
    ),
    # LLM-generated HTML for a listing. The highest reply_id per listing takes precedence.
    "format_replies": "reply_id BIGINT, listing_id STRING, replied_at TIMESTAMP_NTZ, reply STRING",
    # The crawl history of employer links, one row per fetch.
    "page_snapshots": (
        "fetch_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, response_code INT, final_url STRING, "
        "html STRING, fetch_error STRING"
    ),
    # LLM estimates of how likely a page is to be a soft 404. The highest reply_id takes precedence.
    "soft404_replies": "reply_id BIGINT, fetch_id BIGINT, replied_at TIMESTAMP_NTZ, reply STRING",
    # Posts as returned by the site's API. meta.footnotes holds the employer's link.
    "posts": (
        "id BIGINT, status STRING, date_gmt TIMESTAMP_NTZ, modified_gmt TIMESTAMP_NTZ, link STRING, "
        "title STRUCT<rendered: STRING>, meta STRUCT<footnotes: STRING>"
    ),
    # The site's responses to requests to make a post private.
    "update_receipts": (
        "receipt_id BIGINT, post_id BIGINT, sent_at TIMESTAMP_NTZ, response_code INT, body STRING"
    ),
    # The site's responses to requests to create a draft from a listing. HTTP 201 means a post was created.
    "draft_receipts": (
        "receipt_id BIGINT, listing_id STRING, sent_at TIMESTAMP_NTZ, response_code INT, post_id BIGINT"
    ),
    # Page views not yet assigned to an arm.
    "visits": (
        "visit_id BIGINT, visitor_id BIGINT, ts TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
        "referrer STRING, page_url STRING"
    ),
    # Stored arm assignments for returning visitors.
    "assignments": "visitor_id BIGINT, treatment_group BIGINT, assigned_at TIMESTAMP_NTZ",
    # Beacons from browsers that assigned their arm client-side. Form fields are the raw posted strings.
    "exposure_beacons": (
        "beacon_id BIGINT, visitor_id BIGINT, ts TIMESTAMP_NTZ, survey_id STRING, treatment_group STRING, "
        "post_url STRING, job_ad_url STRING"
    ),
    # Clicks on an advert's Continue button, the outcome of the experiment.
    "continue_events": "continue_id BIGINT, ts TIMESTAMP_NTZ, survey_id STRING",
}
