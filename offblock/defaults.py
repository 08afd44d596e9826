"""Default business settings shared across jobs."""

# Airports and carriers retained during cleaning. The "JKF" spelling is intentional: existing extracts
# exclude JFK flights, so callers who need them must pass their own list.
AIRPORTS = ("ORD", "JKF", "LGA", "EWR", "BOS", "IAH", "ATL", "DEN", "SFO", "MIA")
CARRIERS = ("AA", "UA", "DL", "WN")

# Minimum departure delay, in minutes, for a flight to be labelled as delayed.
DELAY_MINUTES = 40

# Features available before departure, in feature vector order.
CATEGORICAL_FEATURES = ("carrier", "dest", "origin", "dofw")
NUMERIC_FEATURES = ("crsdephour", "crselapsedtime", "crsarrtime", "crsdeptime", "dist")
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES

# Training keeps all delayed flights and downsamples on-time flights to this percentage.
ON_TIME_PERCENT = 29
SEED = 36

# Decision tree hyperparameters and the depth grid for cross-validation.
MAX_BINS = 7000
DEPTH = 5
DEPTHS = (4, 5, 6)
FOLDS = 3

# Trigger interval for live streams; also the duration of a reporting batch.
BATCH_INTERVAL = "2 seconds"
