"""Help desk table schemas, entity types, and mappings from other labels to those types.

Offsets are zero-based and measured in Unicode code points. End offsets are exclusive.
"""

# One row per ticket delivery. Rows that share a doc_id are duplicates; a path gets a new doc_id with each reply.
TICKETS = (
    "doc_id bigint, path string, queue string, requester string,"
    " modified_at timestamp, arrived_at timestamp, text string"
)

# Unvalidated span predictions for the tickets from external models.
MODEL_SPANS = "doc_id bigint, start_pos int, end_pos int, entity_type string, score double, model string"

# Raw file contents: bulk ticket exports and JSON saved by the annotation tool.
THREAD_FILES = "file_name string, saved_at timestamp, content string"
ANNOTATION_FILES = "file_name string, saved_at timestamp, content string"

# Manually annotated tickets and their persisted train/dev/test split.
LABELS = "array<struct<start_pos: int, end_pos: int, label: string>>"
ANNOTATED_TICKETS = f"sample_id bigint, text string, entities {LABELS}"
SPLIT_MANIFEST = "sample_id bigint, split_name string"

# Results of past experiments, one row per run and token. A sentence_id identifies a whole document.
EXPERIMENT_ROWS = (
    "run_id string, sentence_id bigint, token_index int, token string,"
    " annotation string, prediction string, sentence string"
)

# The centre's dictionary tables.
USER_ACCOUNTS = "username string, full_name string, org string, email string"
COMPANIES = "company string"
PROJECTS = "open_no int, project_code string"
WORD_LISTS = "kind string, entry string"

# Valid phone number patterns for selected countries, one row per number range and dialling format.
NUMBERING_PLANS = (
    "region string, calling_code string, trunk_prefix string, number_pattern string"
)

# Pretrained embeddings for lowercase words.
WORD_VECTORS = "word string, vector array<float>"

# A generic text corpus, with one row per doc_id.
DOCUMENTS = "doc_id bigint, text string"

# Columns common to all span tables.
SPAN_COLUMNS = ("doc_id", "start_pos", "end_pos", "entity_type", "score")

# The tag for tokens outside any entity.
OUTSIDE = "O"

# Entity types that are anonymized by default. Callers can override these.
ANONYMIZED_TYPES = (
    "EMAIL_ADDRESS",
    "PHONE_NUMBER",
    "US_SSN",
    "NRP",
    "PERSON",
    "LOCATION",
    "ADDRESS",
    "USERNAME",
    "CLIENT_COMPANY_NAME",
    "PROJECT_NUMBER",
    "PASSWORD_CODE",
    "SECRET_URL_IP",
    "ID_NUMBER",
    "PORT_NUMBER",
)

# Entity types that the analyzer accepts from external models.
MODEL_TYPES = (
    "PERSON",
    "ID",
    "NRP",
    "PUBLIC_URL_IP",
    "SECRET_URL_IP",
    "CLIENT_COMPANY_NAME",
    "CLIENT_NAME",
    "ADDRESS",
    "LOCATION",
    "LOC",
)

# Entity types that give access to a system rather than identify a person.
TECHNICAL_SECRETS = ("SECRET_URL_IP", "PASSWORD_CODE", "HEX_FINGERPRINT", "PORT_NUMBER")

# Maps annotation labels to analyzer entity types for evaluation.
ANNOTATION_ALIGNMENT = {
    "CLIENT_NAME": "PERSON",
    "ETHNICITY": "NRP",
    "ADDRESS": "LOCATION",
    "SSN": "US_SSN",
}

# Maps analyzer entity types to the labels used for evaluation.
PREDICTION_ALIGNMENT = {"ADDRESS": "LOCATION"}

# Maps label variants in stored experiments to their canonical labels.
STORED_ALIGNMENT = {"ADDRESS": "LOCATION", "CLIENT_NAME": "PERSON"}
