"""The lakehouse this library was built for: table names and defaults shared by the
jobs."""

CLINIC = "patients"                 # clinic extract: lab panel, labels y and risk_band
CLINIC_SNAPSHOTS = "patient_snapshots"     # the extract as it stood on several dates
CALENDAR = "holidays"
CLAIMS = "claims"
CLAIM_FEED = "claim_feed"
REGISTRY = "dataset_registry"
REQUESTS = "label_requests"
SYNTHETIC_SUFFIX = "_synth"
CLINIC_SYNTHETIC = CLINIC + SYNTHETIC_SUFFIX

# Tables of the lakehouse database, as a folder catalog holds them.
LAKE_TABLES = [CLINIC, CLINIC_SYNTHETIC, CALENDAR, CLAIMS, CLAIM_FEED, REGISTRY, REQUESTS]
# Database the source tables of a folder are attached to (external tables).
SOURCE_DATABASE = "lake_sources"
# Database of tables that streams keep up to date.
CURRENT_DATABASE = "lake_current"
