"""Default job settings. Jobs expose the settings they use as parameters."""

from datetime import datetime

# The timestamp that jobs treat as "now". It is fixed for reproducibility; scheduled runs pass their own.
RUN_TIME = datetime(2026, 2, 16, 10, 30)

# The job boards to search, and the maximum number of results per search and board.
BOARDS = ("indeed", "linkedin", "zip_recruiter", "google", "glassdoor")
RESULTS_PER_BOARD = 20

# Keywords that indicate a page or advert lists required qualifications.
KEYWORDS = (
    "qualifications",
    "years of",
    "what you have",
    "what you'll need",
    "what you'll bring",
    "experience and attributes",
)

# Publishing site settings, and the number of days an advert stays valid for search engines.
PUBLISHER = "Example Jobs"
PREAMBLE = "Read the advert, then press Continue."
POSTS_URL = "https://adverts.example/api/posts"
POSTS_PER_PAGE = 100
VALID_DAYS = 60

# Phrases that indicate a soft 404 (a page that loads although the job is gone), mapped to their scores.
SOFT_404_PHRASES = {
    "no longer available": 0.9,
    "page not found": 0.9,
    "position has been filled": 0.8,
    "expired": 0.4,
}
SOFT_404_THRESHOLD = 0.5

# LLM prompt templates and the formatting model's input size limit.
FORMAT_TEMPLATE = "Title: {title}\nLocation: {location}\nDescription: {description}"
SOFT_404_TEMPLATE = "Is this page a soft 404? Answer from 0 to 1.\n{html}"
CHARACTERS_PER_TOKEN = 4
TOKEN_LIMIT = 8000

# Concurrency, per-host rate limit and batch size for external service calls. Results are saved after each
# batch, so an interrupted run repeats at most one batch.
CONCURRENT_CALLS = 8
REQUESTS_PER_SECOND = 5.0
CALLS_PER_BATCH = 5000

# Requests to the publishing site go to manual review after this many failed attempts.
MAX_ATTEMPTS = 5

# Models train on data before this cutoff and score the rest.
TRAINING_CUTOFF = datetime(2026, 1, 20)

# Experiment settings: the target allocation of each arm (0 is the control), the random seed, and the
# window in which a Continue click is attributed to a preceding view.
ARM_SHARES = (1 / 2, 1 / 8, 1 / 8, 1 / 8, 1 / 8)
SEED = 42
ATTRIBUTION_WINDOW_SECONDS = 3600

# Broadcast the treatments table if it has at most this many rows; otherwise use a shuffle join.
MAX_BROADCAST_ARMS = 100
