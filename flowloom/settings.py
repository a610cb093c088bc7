"""Constants that define the published metrics, used as default function arguments."""

GB = 10**9
TB = 10**12

# Routers sample 1 in N packets; stored counters are unscaled.
SAMPLING_RATE = 100

# Per-direction volumes below this threshold (in scaled bytes) are treated as noise.
NOISE_THRESHOLD = 100 * GB

# Each router-day summary keeps the top N rows by volume.
DAILY_ROW_LIMIT = 1000

# Number of top senders that get a matrix node, in addition to the pinned institutions.
RANKED_SENDERS = 40

# The node that aggregates traffic for all institutions without their own node.
CATCH_ALL = "zz.All Other"

HOME_COUNTRIES = ("AU", "NZ")

# AS number of the network that operates the routers.
OPERATOR_AS = 64496

# AS name substrings that identify a research or education network.
RESEARCH_KEYWORDS = (
    "uni",
    "research",
    "foundation",
    "school",
    "lab",
    "institute",
    "college",
    "cern",
    "esnet",
    "supercomputer",
    "reseau",
    "telescope",
    "surfnet",
    "internet2",
    "geant",
    "nordunet",
    "grnet",
    "janet",
)

# World regions and their country codes. All other countries are in OTHER_REGION.
REGIONS = {
    "australia": ("au",),
    "nz_canada": ("nz", "ca"),
    "usa": ("us",),
    "japan": ("jp",),
    "europe": ("ch", "it", "nl", "se", "gb", "de", "fr", "dk", "pl"),
    "india": ("in",),
    "south_africa": ("za",),
}
OTHER_REGION = "other"
