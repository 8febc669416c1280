"""Constants and default settings shared across jobs."""

SPLITS = ("train", "test")

# Source 1 is the master list; the others hold the noisy records to be linked to it.
MASTER_SOURCE = 1
NOISY_SOURCES = (2, 3)
SOURCES = (MASTER_SOURCE, *NOISY_SOURCES)

# A pair is keyed by master id and noisy record id.
PAIR_KEYS = ["s1_id", "o_id"]

# A unit is a partition keyed by noisy source and country. Pairs never span units.
UNIT_KEYS = ["source", "country"]

# Tokens that exceed this frequency within a country are not selective enough for blocking.
MAX_TOKEN_FREQUENCY = 500

# Token candidates and embedding neighbours kept per master record and noisy source.
TOP_CANDIDATES = 40
TOP_NEIGHBOURS = 100

# Minimum scores (inclusive) for a pair to be listed as a candidate or as a match.
CANDIDATE_THRESHOLD = 0.1
MATCH_THRESHOLD = 0.8

SEED = 42
