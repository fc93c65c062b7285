"""Test reports against hand-computed results on small inputs that cover each rule's boundary cases."""

from datetime import date

import pytest

from advertmill.catalog import get_batch_jobs
from tests.helpers import make_timestamp, collect_sorted_rows, write_tables
from tests.records import (
    beacon,
    make_fetch,
    listing,
    make_post,
    make_click,
    make_receipt,
    reply,
    make_soft404_reply,
    make_visit,
)

JOBS = get_batch_jobs()


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: collect_sorted_rows(
        JOBS[name](spark, write_tables(tmp_path, **tables))
    )


def view(visit_id, page_url, **time_offset):
    return make_visit(
        visit_id, None, 0, page_url=page_url, ts=make_timestamp(**time_offset)
    )


def test_board_yield(report):
    listings = [
        listing(listing_id, link)
        for listing_id, link in zip(
            "abcde", ["own", "own", "shared", "", None], strict=True
        )
    ]
    listings += [
        listing("f", "shared", site="google"),
        listing("f", "own", site="google", scraped_at=make_timestamp(days=-1)),
    ]
    pages = [
        make_fetch(1, "own", 200, "Qualifications"),
        make_fetch(2, "shared", 399, "years of"),
    ]
    assert report("board_yield", listings=listings, page_snapshots=pages) == [
        ("google", 1, 1, 1, 1, 0),
        ("indeed", 5, 4, 3, 2, 1),
    ]


def test_keyword_yield(report):
    pages = [
        make_fetch(1, "a", 200, "Qualifications, qualifications"),
        make_fetch(2, "b", 600, "<b>years</b><i>of</i> qualifications"),
        make_fetch(3, "c", 200, "<script>what you have</script>"),
        make_fetch(4, "d", 200, ""),
        make_fetch(5, "e", 200, "what you have"),
        make_fetch(6, "e", 400, "what you have"),
        make_fetch(7, "f", 200),
    ]
    actual = report("keyword_yield", page_snapshots=pages)
    assert len(actual) == 6
    assert [row for row in actual if row[1:] != (0, 0, 0)] == [
        ("qualifications", 2, 1, 0.5),
        ("years of", 1, 0, 0.25),
    ]


def test_screening_misses(report):
    pages = {
        "fetch_failed": (None, "years of"),
        "hidden_in_markup": (200, "<!-- Years of -->"),
        "http_error": (599, "years of"),
        "no_keyword": (200, None),
        "passes": (202, "years of"),
    }
    links = {name: name for name in [*pages, "not_fetched"]} | {"no_link": None}
    listings = [
        *(listing(name, link, description="YEARS OF") for name, link in links.items()),
        listing("mute", None),
    ]
    fetches = [
        make_fetch(fetch_id, url, *page)
        for fetch_id, (url, page) in enumerate(pages.items())
    ]
    expected = sorted(
        (name, "indeed", link, name) for name, link in links.items() if name != "passes"
    )
    assert (
        report("screening_misses", listings=listings, page_snapshots=fetches)
        == expected
    )


def test_search_funnel_applies_limit_before_screening(report):
    links = [None, "", "down", "plain", *["good"] * 17]
    searches = [
        {
            "search_id": search_id,
            "occupation": "bake",
            "location": "WA",
            "since_text": since,
        }
        for search_id, since in enumerate(["2/1/2026", "2/2/2026", "2/30/2026"])
    ]
    assert report(
        "search_funnel",
        searches=searches,
        listings=[listing(f"{i:02}", link) for i, link in enumerate(links)],
        page_snapshots=[
            make_fetch(1, "down", 400, "years of"),
            make_fetch(2, "plain", 200),
            make_fetch(3, "good", 200, "years of"),
        ],
    ) == [(0, 21, 20, 19, 17, 16), (1, 0, 0, 0, 0, 0), (2, 0, 0, 0, 0, 0)]


def test_format_word_drift(report):
    assert report(
        "format_word_drift",
        listings=[
            listing(
                "a",
                None,
                company="Elm Co",
                description="Elm bakes BREAD, bread and 2 pies",
            ),
            listing("b", None, description=""),
            listing("c", None),
        ],
        format_replies=[
            reply(1, "a", "superseded"),
            reply(
                2,
                "a",
                '<p class="pies">The hiring company bakes&nbsp;bread and 2 cakes, Baker: apply</p>',
            ),
            reply(3, "b", "new"),
            reply(4, "c", "new"),
        ],
        treatments=[{"treatment_group": 1, "message": "Apply!"}],
    ) == [("a", 5, 1, 1, 0.2), ("b", 0, 0, 1, None)]


def test_revived_posts(report):
    pages = [
        make_fetch(1, "back", 404, hours=-1),
        make_fetch(2, "back", 503),
        make_fetch(3, "back", 200, microseconds=1),
        make_fetch(4, "same moment", 200),
        make_fetch(5, "soft", 200, hours=1),
        make_fetch(6, "unjudged", 200, hours=1),
    ]
    posts = [
        make_post(post_id, link, "private")
        for post_id, link in enumerate(["back", "same moment", "soft", "unjudged"])
    ]
    replies = [
        make_soft404_reply(3, "0.5"),
        make_soft404_reply(4, "0"),
        make_soft404_reply(5, "0.51"),
    ]
    assert report(
        "revived_posts",
        posts=[*posts, make_post(9, "back")],
        page_snapshots=pages,
        soft404_replies=replies,
    ) == [(0, "back", make_timestamp(), make_timestamp(microseconds=1), 503)]


def test_lapsed_posts(report):
    posts = [
        make_post(
            1, None, link="a", date_gmt=make_timestamp(days=-58, microseconds=-1)
        ),
        make_post(2, None, link="a", date_gmt=make_timestamp(days=-58)),
        make_post(3, None, link="b", date_gmt=make_timestamp(days=-70)),
        make_post(4, None, "draft", date_gmt=make_timestamp(days=-70)),
    ]
    views = [
        view(1, "a", days=2, microseconds=-1),
        view(2, "a?x", days=2),
        view(2, "a?x", days=2),
    ]
    assert report("lapsed_posts", posts=posts, visits=views) == [
        (1, date(2026, 2, 15), 1, 1),
        (3, date(2026, 2, 4), 12, 0),
    ]


def test_advert_lifecycle(report):
    assert report(
        "advert_lifecycle",
        posts=[
            make_post(1, "job", link="a", date_gmt=make_timestamp(hours=1)),
            make_post(2, "job", link="b"),
        ],
        listings=[
            listing("x", "job", scraped_at=make_timestamp(days=-1)),
            listing("x", "moved"),
        ],
        page_snapshots=[
            make_fetch(1, "job", 404),
            make_fetch(2, "job", 202, hours=1),
            make_fetch(3, "job", 404, hours=2),
        ],
        visits=[
            view(1, "a#top", hours=3),
            view(2, "a", hours=2),
            view(2, "a", hours=2),
        ],
        update_receipts=[
            make_receipt(1, None, 200, 1, hours=4, seconds=-1),
            make_receipt(2, None, 500, 1, hours=9),
        ],
    ) == [
        (
            1,
            make_timestamp(days=-1),
            make_timestamp(hours=1),
            make_timestamp(hours=2),
            2,
            make_timestamp(hours=1),
            make_timestamp(hours=4, seconds=-1),
            2,
        ),
        (2, make_timestamp(days=-1), None, None, 0, None, None, None),
    ]


def test_views_on_dead_links(report):
    pages = [
        make_fetch(1, "job", 200, hours=1),
        make_fetch(2, "job", 200, hours=3),
        make_fetch(3, "job", 410, hours=3),
    ]
    assert report(
        "views_on_dead_links",
        posts=[
            make_post(1, "job", link="a"),
            make_post(2, "", link="b"),
            make_post(3, "job", link="unread"),
        ],
        page_snapshots=[*pages, make_fetch(4, "job", None, hours=2)],
        visits=[*(view(hour, "a?x", hours=hour) for hour in range(6)), view(9, "b")],
    ) == [(1, 6, 2, 3, 1), (2, 1, 0, 0, 1)]


def test_link_survival(report):
    pages = [make_fetch(fetch_id, url, 200) for fetch_id, url in enumerate("abcd")] + [
        make_fetch(4, "a", 404, days=1, microseconds=-1),
        make_fetch(5, "b", 200, days=1),
        make_fetch(6, "c", 200, days=1),
        make_fetch(7, "d", 500),
        make_fetch(8, "d", 200, days=3),
        make_fetch(9, "d", None, days=9),
        make_fetch(10, "never good", 404),
    ]
    assert report(
        "link_survival",
        page_snapshots=pages,
        soft404_replies=[make_soft404_reply(5, "0.6"), make_soft404_reply(6, "0.5")],
    ) == [
        (0, 4, 1, 0, pytest.approx(0.75)),
        (1, 3, 1, 1, pytest.approx(0.5)),
        (3, 1, 0, 1, pytest.approx(0.5)),
    ]


def test_host_health(report):
    response_codes = [200, 401, 403, 429, 404, 410, 500, 599, None, 600]
    pages = [
        make_fetch(n, "https://ELM?a/b" if n else "https://elm", code, hours=n)
        for n, code in enumerate(response_codes)
    ]
    assert report(
        "host_health", page_snapshots=[*pages, make_fetch(99, "elm", 202)]
    ) == [
        ("", 1, 1, 0, 0, 0, 0, 0, 1, 0.0, None),
        ("elm", 10, 2, 1, 3, 2, 2, 1, 1, 0.1, make_timestamp()),
    ]


def test_listing_feed_quality(report):
    complete_fields = {"company": "Elm", "description": "Bake"}
    listings = [
        *[listing("a", "https://elm", **complete_fields, date_posted=date(2026, 2, 14))]
        * 2,
        listing("b", "HTTP://elm", **complete_fields, date_posted=date(2026, 2, 15)),
        listing(
            "a",
            None,
            **complete_fields,
            title="\xa0",
            scraped_at=make_timestamp(days=1),
        ),
    ]
    assert report("listing_feed_quality", listings=listings) == [
        ("indeed", date(2026, 2, 14), 3, 1, 2, 0, 1, 0, 1),
        ("indeed", date(2026, 2, 15), 1, 0, 0, 1, 0, 1, 0),
    ]


def test_effects_by_requirements(report):
    requirement_counts = [("a", "three", 3), ("b", "six", 1), ("c", "six", 6)]
    first_exposures = [
        beacon(1, 1, 0, "three"),
        beacon(2, 2, 1, "three?x"),
        beacon(3, 3, 4, "three"),
        beacon(4, 4, 2, "six"),
    ]
    assert report(
        "effects_by_requirements",
        listings=[
            listing(
                listing_id, link, description="Qualifications" + "\n* skill" * count
            )
            for listing_id, link, count in requirement_counts
        ],
        posts=[make_post(1, "three", link="three"), make_post(2, "six", link="six")],
        exposure_beacons=[
            *first_exposures,
            beacon(5, 4, 0, "three", hours=1),
            beacon(6, 6, 0, None),
            beacon(7, 7, 0, "six"),
        ],
        assignments=[{"visitor_id": 7, "treatment_group": 0}],
        continue_events=[
            make_click(1, seconds=-1),
            make_click(2, seconds=3600),
            make_click(3, seconds=3601),
            make_click(4),
        ],
    ) == [
        ("1-3", 1, 2, 0.0, 0.5, 0.5),
        ("6+", 0, 1, None, 1.0, None),
        ("unknown", 1, 0, 0.0, None, None),
    ]


def test_reconcile_drafts(report):
    receipts = [
        *[make_receipt(1, "created", 201, 1)] * 2,
        make_receipt(2, "found", None, seconds=30),
        make_receipt(3, "too early", 429, seconds=-31),
        make_receipt(4, "deleted", 201, 99, days=1),
        make_receipt(5, "deleted", 503, days=1),
        *(make_receipt(receipt_id, "tired", 500) for receipt_id in range(6, 11)),
    ]
    post_timestamps = [
        make_timestamp(seconds=40),
        make_timestamp(seconds=91),
        make_timestamp(seconds=90),
        make_timestamp(seconds=30),
    ]
    assert report(
        "reconcile_drafts",
        draft_receipts=receipts,
        posts=[
            make_post(post_id, "job", date_gmt=ts)
            for post_id, ts in enumerate(post_timestamps, start=1)
        ],
        listings=[
            listing("found", "job"),
            listing("found", "new", scraped_at=make_timestamp(days=1)),
            listing("too early", "job"),
        ],
    ) == [
        ("created", 1, 201, "created", 1),
        ("deleted", 2, 503, "review", None),
        ("found", 1, None, "found", 3),
        ("tired", 5, 500, "review", None),
        ("too early", 1, 429, "retry", None),
    ]


def test_outdated_posts(report):
    def make_listing_history(listing_id, *versions):
        return [
            listing(listing_id, None, scraped_at=make_timestamp(days=day), **version)
            for day, version in enumerate(versions)
        ]

    listings = [
        *make_listing_history(
            "changed",
            {},
            {"company": "Oak"},
            {"title": "baker"},
            {},
            {"location": None, "description": ""},
        ),
        *make_listing_history("undone", {}, {"title": "Cook"}, {}),
    ]
    receipts = [
        make_receipt(1, "changed", 201, 1),
        make_receipt(2, "undone", 201, 2),
        make_receipt(3, "changed", 201, 3, seconds=-1),
    ]
    posts = [make_post(post_id, None) for post_id in (1, 2, 3)]
    assert report(
        "outdated_posts", listings=listings, draft_receipts=receipts, posts=posts
    ) == [
        (
            1,
            "changed",
            make_timestamp(),
            make_timestamp(days=2),
            "location,description",
            "Baker",
            None,
            "",
        )
    ]


def test_experiment_dataset(report):
    replies = [
        reply(2, "a", 'id="treat1"'),
        reply(1, "a", 'id="treat2"', hours=1),
        reply(3, "a", "", hours=3),
    ]
    advert_fields = (1, "a", make_timestamp(hours=2), "Baker", None, "Elmby, WA")
    assert report(
        "experiment_dataset",
        exposure_beacons=[
            beacon(1, 1, 1, "ad?x"),
            beacon(2, 1, 2, "ad"),
            beacon(3, 2, 2, "ad"),
            beacon(4, 3, 0, ""),
        ],
        continue_events=[make_click(2, seconds=5)],
        posts=[make_post(1, None, link="ad"), make_post(2, None, link="ad")],
        draft_receipts=[
            make_receipt(1, "a", 201, 1, hours=2),
            make_receipt(2, "b", 201, 1, hours=2),
        ],
        listings=[
            listing("a", None),
            listing("a", None, title="Cook", scraped_at=make_timestamp(hours=3)),
        ],
        format_replies=replies,
    ) == [
        (1, 1, make_timestamp(), 1, *advert_fields, True, False),
        (2, 1, make_timestamp(), 1, *advert_fields, True, True),
        (3, 2, make_timestamp(), 2, *advert_fields, False, False),
        (4, 3, make_timestamp(), 0, *[None] * 7, False),
    ]
