"""Business constants shared across the library."""

from datetime import date

# Feature snapshots are delivered two days after their snapshot date.
SNAPSHOT_LAG_DAYS = 2

# Default run date for the named plans.
RUN_DATE = date(2019, 4, 15)

# Collection date of the ground truth. General age groups are computed as of this date.
GROUND_TRUTH_DATE = date(2018, 8, 30)

# Number of models per ensemble, and the random seed for all shuffling and hyperparameter searches.
FOLD_COUNT = 5
SEED = 42

# Default threshold for models without a tuned one, and the second tier's offset below the first-tier threshold.
BALANCED_THRESHOLD = 0.5
SECOND_TIER_GAP = 0.05

# Population share of each class, for each task of the general demographic model.
POPULATION_SHARES = {
    "gender": (0.493, 0.507),
    "age": (0.113, 0.171, 0.247, 0.199, 0.151, 0.119),
}
CLASS_COUNTS = {task: len(shares) for task, shares in POPULATION_SHARES.items()}
