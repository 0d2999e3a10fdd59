"""Default parameter values shared across jobs."""

# A sample is keyed by its recording and sample index, and has 24 channel values.
SAMPLE_KEY = ("recording_id", "sample_idx")
NUM_CHANNELS = 24

TRAIN = "train"
EVAL = "eval"
SPLITS = (TRAIN, EVAL)

# Classifiers treat each integer age from 11 to 110 as a class, with zero-based labels.
LABEL_OFFSET = 11.0
NUM_CLASSES = 100

# Maximum samples per recording and per age, for trial runs and full runs.
TRIAL_CAP = 2_000
FULL_CAP = 100_000

# Maximum cardinality of a categorical channel, for the boosted tree and the deep tree.
BOOSTED_TREE_MAX_CATEGORIES = 4
DEEP_TREE_MAX_CATEGORIES = 24

TREE_BINS = 32
TRAINING_PARTITIONS = 50
NUM_FOLDS = 6
PREVIEW_ROWS = 100
SEED = 42
