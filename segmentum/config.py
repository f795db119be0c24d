"""Defaults shared by the jobs.

The values below reproduce the behaviour of the original single-machine
segmentation scripts: the income cap, the age cap, the number of model
features, the number of clusters and the random seed.
"""

from __future__ import annotations

import datetime as dt

# Income strictly below this value is kept by the outlier filter.
INCOME_LIMIT = 200000.0
# Age at or below this value is kept by the age filter.
AGE_LIMIT = 90
# Reference day for age and tenure when none is given.
DEFAULT_AS_OF = dt.date(2026, 3, 1)
# Number of highest-variance features the model keeps.
N_FEATURES = 8
# Number of clusters of the production model and the seed of every fit.
K = 3
SEED = 42
# Range of k tried by the elbow / silhouette sweep.
SWEEP_KS = tuple(range(2, 13))
# Saved models used by default for scoring and for migration reports.
DEFAULT_MODEL_ID = 7001
SECOND_MODEL_ID = 7002
# Lateness threshold of the request latency report.
LATE_THRESHOLD_SECONDS = 5 * 60
# Bounded wait for late requests in the hourly stream counts.
ALLOWED_LATENESS_SECONDS = 2 * 60 * 60
# How far arrival times in the request log may be out of order.
LOG_DISORDER_SECONDS = 24 * 60 * 60
# Days since the last purchase from which a customer is at risk of leaving.
CHURN_RECENCY_DAYS = 60
# Campaign action that marks the segment to win back.
REENGAGEMENT_ACTION = "WIN-BACK"
# Percentage points that a segment's share may move from the training mix.
DRIFT_POINTS = 3.0
# Action tag of segments whose catalogue row carries none.
DEFAULT_ACTION = "REVIEW"
