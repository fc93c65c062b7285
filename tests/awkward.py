"""Small synthetic tables covering edge cases that are rare in real logs.

Keys and timestamps have low cardinality, so ties, boundary values, shared URLs and hot keys are common.
The tables still satisfy their constraints: ids repeat only in exact duplicates, and required columns are non-null.
"""

import random
from datetime import date, datetime, timedelta

from tests.helpers import make_timestamp

URLS = [
    f"https://{host}.example/jobs/{number}"
    for host in ("elm", "Oak")
    for number in range(24)
]
EDGE_CASE_URLS = [
    "",
    " ",
    "[]",
    " https://elm.example/jobs/1",
    "HTTP://elm.example",
    "http://ash.example:80?x#y",
]
PAGES = [f"https://adverts.example/job/{number}/" for number in range(25)]
SURVEY_IDS = [str(1_000_000_000 + number) for number in range(40)]
BAD_SURVEY_IDS = [
    None,
    "",
    "undefined",
    "0123456789",
    "1000000001\n",
    " 1000000002",
    "١٠٠٠٠٠٠٠٠٠",
]
SITES = [
    "indeed",
    "indeed",
    "indeed",
    "linkedin",
    "google",
    "zip_recruiter",
    "glassdoor",
    "Indeed",
]
TITLES = [
    "Baker",
    "BAKER",
    " Head baker\xa0",
    "Café Cook/Server",
    'The "Lead" </script> \\',
    "R&D <50%>",
    "",
    None,
]
COMPANIES = [
    "Elm, Inc.",
    "elm, inc. ",
    "École (West)",
    "A+ $aver\\E",
    "Oak & Ash",
    " ",
    "",
    None,
]
LOCATIONS = [
    "Elmby, WA, US",
    " , Elmby ,, WA",
    "WA, US",
    "US",
    "Remote",
    "\xa0Oakton\xa0,\tOR",
    "",
    None,
]
RESPONSE_CODES = [200] * 8 + [202, 304, 401, 404, 410, 429, 503, 999, None]
LINES = [
    "# Duties",
    "### What you'll need ",
    "**Qualifications**",
    "** **",
    "**a*b**",
    "#",
    "---",
    "--",
    "",
    "\r",
    "* 3+ years of C++",
    "- 10-12 Years\xa0",
    "•  100 years",
    "* a < b & c",
    "  - tidy\r",
    "-x",
    "a-*-*-b ½ é 😀",
    "Elm, Inc. Elm, Inc. hires; ELM, INC.x",
    "Ask école (west)! A+ $aver\\E",
    'say "{hi}" 100%',
    "What you’ll need",
]
MARKUP = [
    "<h2>QUALIFICATIONS</h2>",
    "<b>years</b><i>of</i>",
    "What you&#39;ll need",
    "years&nbsp;of",
    "<p> </p>",
    "<script>'</p>qualifications'</script>",
    "<!-- what you have > -->",
    '<a title="a > years of">x</a>',
    "No longer available",
    "page <b>not</b> found",
    "expired",
    "1 < 2 &amp;lt; &#x2713;",
    'line\r\nbreak, "quoted"',
]
TREATMENT_HTML = "".join(f'<p id="treat{arm}">note</p>' for arm in range(5))
REPLY_PARTS = [
    " <H2>Baker</h2>",
    "<h3>Years of</h3><ul><li>tidy</li></UL>",
    "<ul><li>😀</li></ul>\n<!-- x -->",
    TREATMENT_HTML,
    "```",
    "<body>",
    "Oak &amp; Ash",
    "Duties &nbsp; hires",
    "<!-- open",
    "1 < 2",
]
PROBABILITIES = [
    "0.1",
    "0.5",
    "0.6",
    " .7\xa0",
    "1.",
    "9e-1",
    "85",
    "-0.1",
    "85%",
    "nan",
    "0.9f",
    "1_0",
    "",
    None,
]


class _RandomDataGenerator(random.Random):
    def hot(self, values: list):
        """Sample with skew: return the first value a third of the time, otherwise choose uniformly."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def time(self) -> datetime:
        """Return a timestamp in a three-day range, within one microsecond of a half-hour boundary."""
        return make_timestamp(
            days=self.randrange(3), hours=9, minutes=30 * self.randrange(6)
        ) + timedelta(microseconds=self.choice([0, 0, 0, 1, -1]))

    def text(
        self, parts: list[str], separator: str = "", max_parts: int = 4
    ) -> str | None:
        return (
            None
            if self.random() < 0.1
            else separator.join(self.choices(parts, k=self.randint(0, max_parts)))
        )

    def link(self, urls: list[str] = URLS) -> str | None:
        return self.hot([*urls, *EDGE_CASE_URLS, "https://never.example/", None])

    def page(self) -> str | None:
        page = self.hot([*PAGES, "", None])
        return page and page + self.choice(["", "", "?a=1#b", "#b?a"])

    def ids(self, count: int) -> list[int]:
        """Return unique ids in random order, too large to be represented exactly as doubles."""
        return [2**60 + offset for offset in self.sample(range(10 * count), count)]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    tables = (
        _generate_publishing_tables(rng)
        | _generate_expiry_tables(rng)
        | _generate_experiment_tables(rng)
    )
    return tables | {"draft_receipts": _generate_draft_receipts(rng, tables)}


def _generate_draft_receipts(
    rng: _RandomDataGenerator, tables: dict[str, list[dict]]
) -> list[dict]:
    listing_ids, post_ids = (
        sorted({row["id"] for row in tables[name]}) for name in ("listings", "posts")
    )
    receipts = [
        {
            "receipt_id": receipt_id,
            "listing_id": rng.hot([*listing_ids, "unknown"]),
            "sent_at": rng.time() - timedelta(seconds=rng.choice([0, 25, 60])),
            "response_code": rng.choice([201, 201, 201, 200, 400, 429, 503, None]),
            "post_id": rng.choice([*post_ids[:120], 7, *[None] * 30]),
        }
        for receipt_id in rng.ids(450)
    ]
    return rng.with_copies(receipts)


def _generate_publishing_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    listing_ids = [
        f"{prefix}-{number}" for prefix in ("a", "B", "é") for number in range(60)
    ]
    scrapes = sorted({(rng.hot(listing_ids), rng.time()) for _ in range(500)})
    listings = [
        {
            "id": listing_id,
            "scraped_at": scraped_at,
            "site": rng.choice(SITES),
            "title": rng.hot(TITLES),
            "company": rng.hot(COMPANIES),
            "location": rng.hot(LOCATIONS),
            "date_posted": rng.choice(
                [date(2026, 1, 4), date(2026, 1, 5), date(2026, 2, 15), None]
            ),
            "job_url_direct": rng.link(),
            "description": rng.text(LINES, "\n", 12),
            "is_remote": rng.choice([True, False, None]),
            "pay_interval": rng.choice(["hourly", "", None]),
            "min_amount": rng.choice([0.1, 1e21, None]),
        }
        for listing_id, scraped_at in scrapes
    ]
    unchanged_rescrapes = [
        row | {"scraped_at": row["scraped_at"] + timedelta(seconds=1)}
        for row in listings[::4]
    ]
    search_criteria = [
        ("", "", "1/4/2026"),
        ("baker", "elmby", "01/05/2026"),
        ("Baker", "Elmby", "1/1/2026"),
        ("CAFÉ cook/", ", wa", "1/1/2026"),
        ("50%", "s", "1/1/2026"),
        ("b_ker", "%", "1/1/2026"),
        ("Baker", "US", "2/30/2026"),
        ("Baker", "US", "1/5/2026\n"),
        ("Baker", "US", "2/17/2026"),
    ]
    return {
        "searches": [
            {
                "search_id": search_id,
                "occupation": occupation,
                "location": location,
                "since_text": since,
            }
            for search_id, (occupation, location, since) in enumerate(search_criteria)
        ],
        "listings": rng.with_copies(listings + unchanged_rescrapes),
        "format_replies": [
            {
                "reply_id": reply_id,
                "listing_id": rng.hot([*listing_ids, "unknown"]),
                "replied_at": rng.time(),
                "reply": rng.text(REPLY_PARTS),
            }
            for reply_id in rng.ids(400)
        ],
    }


def _generate_expiry_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    fetch_ids, post_ids = rng.ids(300), rng.ids(400)
    fetches = [
        {
            "fetch_id": fetch_id,
            "url": rng.hot(URLS + EDGE_CASE_URLS),
            "fetched_at": rng.time(),
            "response_code": rng.choice(RESPONSE_CODES),
            "final_url": rng.choice([None, rng.link()]),
            "html": rng.choice(
                [
                    "<p>Years of</p>",
                    "<i>Years</i>of",
                    rng.text(MARKUP),
                    rng.text(MARKUP),
                ]
            ),
        }
        for fetch_id in fetch_ids
    ]
    replies = [
        {
            "reply_id": reply_id,
            "fetch_id": rng.hot([*fetch_ids, 7]),
            "replied_at": rng.time(),
            "reply": rng.hot(PROBABILITIES),
        }
        for reply_id in rng.ids(600)
    ]
    posts = [
        {
            "id": post_id,
            "status": rng.hot(["publish", "publish", "draft", "private", "Publish"]),
            "date_gmt": rng.choice([None, rng.time(), rng.time() - timedelta(days=60)]),
            "modified_gmt": rng.time(),
            "link": rng.hot([*PAGES, "", "https://adverts.example/unread/"]),
            "title": rng.choice(
                [None, {"rendered": None}, {"rendered": ""}, {"rendered": "Baker"}]
            ),
            "meta": (
                None if rng.random() < 0.05 else {"footnotes": rng.link(URLS[:-10])}
            ),
        }
        for post_id in post_ids
    ]
    receipts = [
        {
            "receipt_id": receipt_id,
            "post_id": rng.hot([*post_ids[:60], 7]),
            "sent_at": rng.time(),
            "response_code": rng.choice([200, 200, 201, 403, 429, 500, None]),
            "body": rng.choice([None, "", " busy\n", "😀" * 201]),
        }
        for receipt_id in rng.ids(300)
    ]
    # Ensure the hot-key URL recovers on its latest fetch, regardless of its randomly generated history.
    recovery_fetch = {
        "fetch_id": 1,
        "url": URLS[0],
        "fetched_at": make_timestamp(days=3),
        "response_code": 200,
        "html": MARKUP[0],
    }
    return {
        "page_snapshots": [*fetches, recovery_fetch],
        "soft404_replies": [
            *replies,
            {
                "reply_id": 1,
                "fetch_id": 1,
                "replied_at": make_timestamp(),
                "reply": "0.5",
            },
        ],
        "posts": posts,
        "update_receipts": rng.with_copies(receipts),
    }


def _generate_experiment_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    visitor_ids = list(range(-2, 200))
    referrers = [
        "",
        None,
        "mail",
        "HTTPS://Seek.example:8080/a?b",
        "https://seek.example",
        "app://#x",
    ]
    visits = [
        {
            "visit_id": visit_id,
            "visitor_id": rng.hot([*visitor_ids[:40], None, None]),
            "ts": rng.time(),
            "received_at": rng.time(),
            "referrer": rng.choice(referrers),
            "page_url": rng.page(),
        }
        for visit_id in [-5, *rng.ids(400)]
    ]
    beacons = [
        {
            "beacon_id": beacon_id,
            "visitor_id": rng.hot(visitor_ids),
            "ts": rng.time(),
            "survey_id": rng.hot(SURVEY_IDS + BAD_SURVEY_IDS),
            "treatment_group": rng.hot([*"0123401234", "5", "1\n", "01", None]),
            "post_url": rng.choice(referrers),
            "job_ad_url": rng.page(),
        }
        for beacon_id in rng.ids(600)
    ]
    continue_events = [
        {
            "continue_id": continue_id,
            "ts": rng.time(),
            "survey_id": rng.hot(SURVEY_IDS + BAD_SURVEY_IDS),
        }
        for continue_id in rng.ids(200)
    ]
    return {
        "treatments": [
            {"treatment_group": arm, "message": f"Note $1 \\{arm}" * bool(arm)}
            for arm in (4, 0, 1, 2)
        ],
        "assignments": [
            {
                "visitor_id": visitor_id,
                "treatment_group": rng.choice([0, 3, 9]),
                "assigned_at": rng.time(),
            }
            for visitor_id in visitor_ids[1::7]
        ],
        "visits": rng.with_copies(visits),
        "exposure_beacons": rng.with_copies(beacons),
        "continue_events": rng.with_copies(continue_events),
    }
