"""Deterministic randomization for the experiment.

Each value is a hash of the seed and the visit id, so it is stable across retries, reruns and repartitioning.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, greatest, lit, md5, substring

from advertmill import settings

_MIN_SURVEY_ID = 1_000_000_000
_N_SURVEY_IDS = 9_000_000_000


def _seeded_hash(salt: str, seed: int, visit_id: Column, hex_digits: int) -> Column:
    digest = md5(concat(lit(f"{salt}:{seed}:"), visit_id.cast("string")))
    return conv(substring(digest, 1, hex_digits), 16, 10).cast("long")


def assign_arm(visit_id: Column, seed: int = settings.SEED) -> Column:
    """Assign a page view to an arm: control (0) with probability 1/2, and arms 1 to 4 with 1/8 each."""
    return greatest(_seeded_hash("arm", seed, visit_id, 8) % 8 - 3, lit(0))


def generate_survey_id(visit_id: Column, seed: int = settings.SEED) -> Column:
    """Generate the ten-digit id that links a survey response to a page view. Collisions are possible."""
    return _MIN_SURVEY_ID + _seeded_hash("survey", seed, visit_id, 15) % _N_SURVEY_IDS
