"""Schemas of the main tables. Explicit schemas avoid an inference job on every read and are required for streaming."""

# Maps each header field of a delivered CSV file, in file order, to its target column.
HEADER_TO_COLUMN = {
    "Domain": "domain",
    "Repository Name": "repository_name",
    "Full Name": "full_name",
    "Description": "description",
    "Primary Language": "primary_language",
    "Stars Count": "stars",
    "Forks Count": "forks",
    "Watchers Count": "watchers",
    "Open Issues Count": "open_issues",
    "Has Wiki": "has_wiki",
    "Has Pages": "has_pages",
    "Has Projects": "has_projects",
    "Size (KB)": "size_kb",
    "Created At": "created_at",
    "Updated At": "updated_at",
    "Pushed At": "pushed_at",
    "Default Branch": "default_branch",
    "Owner Login": "owner_login",
    "Owner Type": "owner_type",
    "License": "license",
    "Topics": "topics",
}
COLUMN_TO_HEADER = {column: header for header, column in HEADER_TO_COLUMN.items()}
SOURCE_COLUMNS = tuple(COLUMN_TO_HEADER)

SOURCE_FIELDS = ", ".join(f"{name} string" for name in SOURCE_COLUMNS)

LISTINGS = (
    f"row_id bigint, {SOURCE_FIELDS}, source_file string, extracted_at timestamp_ltz"
)

EXTRACTED_RECORDS = f"file_id bigint, record_no bigint, {SOURCE_FIELDS}, source_file string, extracted_at timestamp_ltz"

REFUSALS = (
    "file_id bigint, file_name string, record_no bigint, reason string, text string"
)

DELIVERIES = (
    "file_id bigint, file_name string, landed_at timestamp_ltz, csv_text string"
)

SNAPSHOTS = """
    snapshot_id bigint, fetched_at timestamp_ltz, received_at timestamp_ltz,
    domain string, repository_name string, full_name string, description string, primary_language string,
    stars bigint, forks bigint, watchers bigint, open_issues bigint,
    has_wiki boolean, has_pages boolean, has_projects boolean, size_kb bigint,
    created_at timestamp_ltz, updated_at timestamp_ltz, pushed_at timestamp_ltz,
    default_branch string, owner_login string, owner_type string, license string, topics array<string>
"""

VIEWS = """
    view_id bigint, view_name string,
    domains array<string>, languages array<string>, star_tiers array<string>, owner_types array<string>,
    year_from int, year_to int, is_active boolean, is_stale boolean, top_n int
"""

PROCESSED = """
    row_id bigint, domain string, repository_name string, full_name string, description string,
    primary_language string, stars bigint, forks bigint, watchers bigint, open_issues bigint,
    has_wiki boolean, has_pages boolean, has_projects boolean, size_kb bigint,
    created_at timestamp_ltz, updated_at timestamp_ltz, pushed_at timestamp_ltz,
    default_branch string, owner_login string, owner_type string, license string, topics string,
    source_file string, extracted_at timestamp_ltz,
    created_year int, created_month int, created_quarter string,
    age_days bigint, age_years double, days_since_update bigint, days_since_push bigint,
    fork_ratio double, issues_per_star double, stars_per_day double, forks_per_day double,
    is_active boolean, is_recently_updated boolean, is_stale boolean, star_tier string, size_tier string,
    topics_list array<string>, topics_count int, has_topics boolean,
    is_org boolean, has_license boolean, is_open_source_friendly boolean, popularity_score double
"""
PROCESSED_COLUMNS = tuple(field.split()[0] for field in PROCESSED.split(","))
