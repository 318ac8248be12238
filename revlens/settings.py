"""Fixed analysis settings shared by all jobs."""

# Part-of-speech tags whose tokens become terms (Penn Treebank); plural and
# proper nouns, prepositions, pronouns and punctuation are left out.
KEPT_TAGS = (
    "CC", "CD", "DT", "JJ", "JJR", "JJS", "MD", "NN",
    "RB", "RBR", "RBS", "VB", "VBD", "VBG", "VBN", "VBP", "VBZ",
)

# Tag pairs (previous kept token, current kept token) that form a phrase term.
BIGRAM_TAG_PAIRS = (("RB", "VB"), ("RB", "JJ"))

# Tags that mark a noun mention in aspect mining.
NOUN_TAGS = ("NN", "NNP", "NNPS", "NNS")

DEFAULT_CATEGORY = "Restaurants"
SPLIT_SEED = 42
# Buckets 0-7 train, 8 validate, 9 test.
TRAIN_BUCKETS = 8
VALIDATE_BUCKETS = 1
SPLITS = ("train", "validate", "test")
TRAINING_SPLITS = ("train", "test")

TOP_TERMS = 2000
DISTINCTIVE_TERMS = 100
REPORTED_FEATURES = 100

# Gradient descent defaults of the original logistic trainer.
GD_STEPS = 100
GD_STEP_SIZE = 1.0
GD_REG = 0.01
GD_TOL = 0.001

ASPECT_THRESHOLD = 5.0
KEYWORDS_PER_SIDE = 15

# Largest lookup table (lexicon, term model, vocabulary) shipped to every task
# as one map value; larger tables are joined instead.
MAX_LOOKUP_ENTRIES = 200_000
