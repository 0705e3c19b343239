"""Business rules for validating, labeling and ranking tracks."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Range:
    """An interval of allowed values, closed unless ``low_open`` and unbounded without ``high``."""

    low: float
    high: float | None = None
    low_open: bool = False


# Tracks outside any of these ranges are dropped as outliers during cleaning.
ENFORCED_RANGES = {
    "popularity": Range(0, 100),
    "loudness": Range(-60, 0),
    "tempo": Range(0, low_open=True),
}
# The other audio features are proportions. Quality reports check this range; cleaning does not.
UNIT_RANGE = Range(0, 1)

# A track is labeled as liked if its popularity is strictly above this threshold.
LIKED_POPULARITY_THRESHOLD = 60
MAX_POPULARITY = 100

# Weights of the engagement score terms, in summation order.
ENGAGEMENT_WEIGHTS = {"popularity_norm": 0.5, "energy": 0.25, "danceability": 0.25}

# Inclusive lower bounds of the medium and fast tempo buckets, in BPM.
TEMPO_BUCKET_EDGES = (90, 130)

# A track is predicted as liked if its probability is strictly above this threshold.
DECISION_THRESHOLD = 0.5
SIGNIFICANCE_LEVEL = 0.05

# Limits on exported recommendations, rows in the log preview, and name length in that preview.
DEFAULT_TOP_N = 100
PREVIEW_ROWS = 10
DISPLAY_NAME_LENGTH = 43

# Training configuration.
SEED = 42
TEST_SIZE = 0.2
NUM_FOLDS = 5
NUM_COMPONENTS = 8

# Model names used in stored scores and manifests.
RANDOM_FOREST_MODEL = "random_forest"
GBT_MODEL = "gbt"
MODEL_NAMES = (RANDOM_FOREST_MODEL, GBT_MODEL)
