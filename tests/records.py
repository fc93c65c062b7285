"""Factories for input table rows with default values, so tests specify only the relevant fields."""

from datetime import date

from tests.helpers import make_timestamp


def listing(listing_id, link, **overrides):
    return {
        "id": listing_id,
        "site": "indeed",
        "title": "Baker",
        "location": "Elmby, WA",
        "date_posted": date(2026, 2, 1),
        "job_url_direct": link,
        "scraped_at": make_timestamp(),
    } | overrides


def make_post(post_id, footnotes, status="publish", **overrides):
    return {
        "id": post_id,
        "status": status,
        "link": "",
        "modified_gmt": make_timestamp(),
        "meta": {"footnotes": footnotes},
    } | overrides


def make_fetch(fetch_id, url, response_code, html=None, **time_offset):
    return {
        "fetch_id": fetch_id,
        "url": url,
        "fetched_at": make_timestamp(**time_offset),
        "response_code": response_code,
        "html": html,
    }


def make_visit(visit_id, visitor_id, day, **overrides):
    return {
        "visit_id": visit_id,
        "visitor_id": visitor_id,
        "ts": make_timestamp(days=day),
        "received_at": make_timestamp(days=day),
    } | overrides


def make_soft404_reply(fetch_id, text):
    return {
        "reply_id": fetch_id,
        "fetch_id": fetch_id,
        "replied_at": make_timestamp(),
        "reply": text,
    }


def reply(reply_id, listing_id, text, **time_offset):
    return {
        "reply_id": reply_id,
        "listing_id": listing_id,
        "replied_at": make_timestamp(**time_offset),
        "reply": text,
    }


def make_receipt(receipt_id, listing_id, response_code, post_id=None, **time_offset):
    request_fields = {
        "receipt_id": receipt_id,
        "listing_id": listing_id,
        "sent_at": make_timestamp(**time_offset),
    }
    return request_fields | {"response_code": response_code, "post_id": post_id}


def beacon(beacon_id, visitor_id, arm, page_url, **time_offset):
    payload = {
        "survey_id": str(10**9 + beacon_id),
        "treatment_group": str(arm),
        "job_ad_url": page_url,
    }
    return {
        "beacon_id": beacon_id,
        "visitor_id": visitor_id,
        "ts": make_timestamp(**time_offset),
    } | payload


def make_click(beacon_id, **time_offset):
    return {
        "continue_id": beacon_id,
        "ts": make_timestamp(**time_offset),
        "survey_id": str(10**9 + beacon_id),
    }
