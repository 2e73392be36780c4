"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

The SQL favors simplicity over scalability and shares no code with the Spark queries.
"""

RAW_FIELDS = "job_id, title, company, location, job_type, experience, skills, posted_date, url, scraped_at, keyword"
STAGED_FIELDS = """job_id, url, keyword, title, company, job_type, location_raw, location_city, skills, skills_count,
    experience_label, experience_min, experience_max, days_ago, posted_date_raw, scraped_at"""
REQUIRED_FIELDS = RAW_FIELDS.split(", ")[:-1]
SLUG = "trim(regexp_replace(lower(coalesce(nullif(keyword, ''), 'unknown')), '[^a-z0-9]+', '_', 'g'), '_')"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def strip(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def lacks(field: str) -> str:
    """Return a SQL predicate that is true when a required field is missing."""
    return (
        "(skills IS NULL)"
        if field == "skills"
        else f"(coalesce({field}, '') IN ('', 'Unknown'))"
    )


def number(text: str, pattern: str, group: int = 1) -> str:
    """Return SQL that parses a regex capture group of ASCII or Arabic-Indic digits as an integer."""
    return f"try_cast(translate(regexp_extract({text}, '{pattern}', {group}), '٠١٢٣٤٥٦٧٨٩', '0123456789') AS HUGEINT)"


def city(text: str) -> str:
    """Return SQL that extracts the city from a free-text location."""
    parts = f"[{strip('piece')} FOR piece IN string_split({text}, ',') IF lower({strip('piece')}) <> 'egypt']"
    return f"""CASE WHEN lower(coalesce({text}, '')) IN ('', 'unknown') THEN 'Unknown'
        WHEN lower({strip(text)}) LIKE 'remote%' THEN 'Remote'
        ELSE coalesce(list_last({parts}), {strip(text)}) END"""


def skill_names(tags: str) -> str:
    """Return SQL that normalizes and deduplicates skill tags, preserving their order."""
    names = f"[lower({strip('tag')}) FOR tag IN {tags}]"
    return f"coalesce(list_filter({names}, lambda name, at_: name <> '' AND list_position({names}, name) = at_), [])"


def days_ago(text: str) -> str:
    """Return SQL that parses a relative date string into an age in days."""
    age_pattern = rf"(?i)(\p{{Nd}}+){WHITESPACE_PATTERN}*(hour|day|week|month)"
    return f"""try_cast(CASE lower(regexp_extract({text}, '{age_pattern}', 2))
        WHEN 'hour' THEN 0 WHEN 'day' THEN 1 WHEN 'week' THEN 7 WHEN 'month' THEN 30
        END * {number(text, age_pattern)} AS INT)"""


def parse_iso_date(text: str) -> str:
    """Return SQL that parses the date part of an ISO 8601 string, yielding NULL if the string is invalid."""
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    iso_pattern = rf"\d{{4}}-\d\d-\d\d([T ]{time_pattern}(:[0-5]\d(\.\d+)?)?(Z|[+-]{time_pattern})?)?"
    return f"CASE WHEN regexp_full_match({text}, '{iso_pattern}') THEN try_cast(left({text}, 10) AS DATE) END"


def parse_iso_timestamp(text: str) -> str:
    """Return SQL that parses an ISO 8601 string as a UTC timestamp, yielding NULL if the string is invalid."""
    offset_case = rf"""CASE WHEN regexp_matches({text}, '(Z|[+-]\d\d:\d\d)$')
        THEN timezone('UTC', try_cast({text} AS TIMESTAMPTZ))"""
    return f"CASE WHEN {parse_iso_date(text)} IS NOT NULL THEN {offset_case} ELSE try_cast({text} AS TIMESTAMP) END END"


def cleaned(source: str, passthrough_columns: str) -> str:
    """Return SQL that cleans the raw postings in ``source`` into staging rows, omitting the cleaning timestamp."""
    range_pattern = (
        rf"(\p{{Nd}}+){WHITESPACE_PATTERN}*-{WHITESPACE_PATTERN}*(\p{{Nd}}+)"
    )
    plus_pattern = r"(\p{Nd}+)\+"
    single_pattern = r"(\p{Nd}+)"
    return f"""
        SELECT {passthrough_columns}, job_id, url, keyword, {strip("coalesce(title, '')")} AS title,
            {strip("coalesce(nullif(company, ''), 'Unknown')")} AS company,
            {strip("coalesce(nullif(job_type, ''), 'Unknown')")} AS job_type,
            location AS location_raw, {city("location")} AS location_city,
            names AS skills, len(names)::INT AS skills_count,
            CASE WHEN lower(coalesce(experience, '')) IN ('', 'unknown', 'not specified') THEN 'Not specified'
                ELSE coalesce(low || '-' || high || ' years', open_ || '+ years', only_ || ' years', experience)
            END AS experience_label,
            try_cast(coalesce(low, open_, only_) AS INT) AS experience_min,
            try_cast(coalesce(high, CASE WHEN open_ IS NULL THEN only_ END) AS INT) AS experience_max,
            {days_ago("posted_date")} AS days_ago, posted_date AS posted_date_raw, scraped_at
        FROM (
            SELECT *, {skill_names("skills")} AS names,
                {number("experience", range_pattern)} AS low, {number("experience", range_pattern, 2)} AS high,
                {number("experience", plus_pattern)} AS open_, {number("experience", single_pattern)} AS only_
            FROM {source}
        )"""


def json_object(text: str) -> str:
    """Return SQL that parses a string as JSON, yielding NULL unless it is a single object."""
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = 'OBJECT' THEN try_cast({text} AS JSON) END"


def json_string(document: str, path: str) -> str:
    """Return SQL that extracts the value at a JSON path, yielding NULL unless it is a string."""
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN json_extract_string({document}, '{path}') END"


def json_text(document: str, field: str, default: str = "") -> str:
    """Return SQL that extracts a string field from a JSON posting, using ``default`` if the key is missing."""
    value = json_string(document, f"$.{field}")
    return f"CASE WHEN NOT json_exists({document}, '$.{field}') THEN '{default}' ELSE {value} END"


def _posting_columns(document: str) -> str:
    skills = f"""CASE WHEN json_type({document}, '$.skills') = 'ARRAY'
        THEN [{json_string("tag", "$")} FOR tag IN json_extract({document}, '$.skills[*]')] END"""
    fields = RAW_FIELDS.split(", ")
    return ", ".join(
        f"{skills if name == 'skills' else json_text(document, name)} AS {name}"
        for name in fields
    )


def rounded_percentage(count: str, decimals: int) -> str:
    """Return SQL for a count as a percentage of the column total, rounded half up."""
    total = f"sum({count}) OVER ()"
    return f"((200 * {10**decimals} * {count} + {total}) // (2 * {total}))::DOUBLE / {10**decimals}"


FILES = f"""
    SELECT *, coalesce(json_array_length(envelope, '$.jobs'), 0)::BIGINT AS total
    FROM (SELECT *, {json_object("body")} AS envelope FROM raw_files)"""

FILE_POSTINGS = f"""
    SELECT *, {_posting_columns("job")}
    FROM (
        SELECT file_name, run_date, total, file_keyword,
            generate_subscripts(jobs, 1)::INT AS job_no, unnest(jobs) AS job
        FROM (
            SELECT *, {json_string("envelope", "$.metadata.keyword")} AS file_keyword,
                json_extract(envelope, '$.jobs[*]') AS jobs
            FROM ({FILES})
        )
    )"""

MESSAGES = f"""
    SELECT topic_partition, message_offset, timezone('UTC', appended_at) AS appended_at, message_key,
        CASE WHEN coalesce(payload, '') = '' THEN 'empty' WHEN posting IS NULL THEN 'malformed' ELSE 'ok' END AS status,
        {_posting_columns("posting")}, {json_text("posting", "_source_file")} AS source_file
    FROM (SELECT *, {json_object("payload")} AS posting FROM (SELECT DISTINCT * FROM topic_messages))"""

VALIDATION_ERRORS = f"""list_filter([
    {{'column_name': 'job_id', 'problem':
        CASE WHEN coalesce(job_id, '') = '' THEN 'missing' WHEN length(job_id) > 255 THEN 'too_long' END}},
    ('title', CASE WHEN title IS NULL THEN 'missing' END),
    ('company', CASE WHEN length(company) > 255 THEN 'too_long' END),
    ('location_raw', CASE WHEN length(location_raw) > 255 THEN 'too_long' END),
    ('location_city', CASE WHEN length(location_city) > 100 THEN 'too_long' END),
    ('experience_label', CASE WHEN length(experience_label) > 100 THEN 'too_long'
        WHEN list_max(regexp_extract_all(experience_label, '[0-9]+')::DOUBLE[]) > 32767 THEN 'out_of_range' END),
    ('skills', CASE WHEN list_max([length({strip("tag")}) FOR tag IN skills]) > 100 THEN 'too_long' END),
    ('skills_count', CASE WHEN skills_count NOT BETWEEN -32768 AND 32767 THEN 'out_of_range' END),
    ('days_ago', CASE WHEN days_ago NOT BETWEEN -32768 AND 32767 THEN 'out_of_range' END)
], lambda found: found.problem IS NOT NULL)"""

IS_LOADABLE = f"len({VALIDATION_ERRORS}) = 0"
