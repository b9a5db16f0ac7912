"""DuckDB SQL fragments for the ingestion rules, used to build each job's reference query.

This module shares no code with the Spark implementation, so each can validate the other.
"""

from __future__ import annotations

FORCED_LONG_COLUMNS = (
    "('I_UNIQ_KPI', 'I_REGRP_KPI', 'I_UNIQ_KPI_JURID_M', 'ID_RP_GA', 'ID_RP_PERS', 'ID_RP_EJ',"
    " 'ID_RP_PERS_LG')"
)

MOVEMENT_FIELDS = (
    "line_type, movement_id long, account_id long, i_uniq_kpi long, booked_on date, amount double,"
    " currency, channel_code long, wording"
)
ACCOUNT_FIELDS = (
    "line_type, account_id long, i_uniq_kpi long, product, account_status, opened_on date,"
    " balance double"
)
LOAN_FIELDS = (
    "line_type, loan_id long, i_uniq_kpi long, id_rp_ej long, signed_on date, term_months long,"
    " lent_amount double, yearly_rate double"
)


def trim(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def to_string(text: str) -> str:
    return f"nullif({trim(text)}, '')"


def to_long(text: str) -> str:
    return f"TRY_CAST(regexp_extract({trim(text)}, '^[+-]?[0-9]+$') AS BIGINT)"


def to_double(text: str) -> str:
    pattern = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$"
    return f"TRY_CAST(regexp_extract(replace({trim(text)}, ',', '.'), '{pattern}') AS DOUBLE)"


def to_date(text: str) -> str:
    pattern = r"^[\x00-\x20]*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([^0-9]|$)"
    year, month, day = (
        f"TRY_CAST(regexp_extract({text}, '{pattern}', {group}) AS INT)"
        for group in (1, 2, 3)
    )
    lenient_date = (
        f"CAST(make_date({year}, 1, 1) + to_months({month} - 1) AS DATE) + ({day} - 1)"
    )
    return (
        f"(CASE WHEN year({lenient_date}) BETWEEN 1 AND 9999 THEN {lenient_date} END)"
    )


def try_make_date(year: str, month: str, day: str) -> str:
    in_range = f"{year} BETWEEN 1 AND 9999 AND {month} BETWEEN 1 AND 12 AND {day} BETWEEN 1 AND 31"
    iso_date = f"printf('%04d-%02d-%02d', {year}, {month}, {day})"
    return f"(CASE WHEN {in_range} THEN TRY_CAST({iso_date} AS DATE) END)"


def parse_folder_date(name: str) -> str:
    is_iso_date = (
        rf"regexp_full_match({name}, '\d{{4}}-\d\d-\d\d') AND {name} >= '0001'"
    )
    return f"(CASE WHEN {is_iso_date} THEN TRY_CAST({name} AS DATE) END)"


def split_raw_fields(line: str, delimiter: str = ";") -> str:
    """Return SQL that splits a line into fields, preserving quotes."""
    field_pattern = f"""[{delimiter}]((?:"(?:[^"]|"")*"?)?[^{delimiter}]*)"""
    return f"regexp_extract_all('{delimiter}' || {line}, '{field_pattern}', 1)"


def split(line: str, delimiter: str = ";") -> str:
    """Return SQL that splits a line into unquoted fields. A blank line yields an empty list."""
    quoted, suffix = (
        f"""regexp_extract(x, '(?s)^"((?:[^"]|"")*)"?(.*)', {group})"""
        for group in (1, 2)
    )
    unquoted = f"""CASE WHEN x LIKE '"_%' THEN replace({quoted}, '""', '"') || {suffix} ELSE x END"""
    fields = (
        f"list_transform({split_raw_fields(line, delimiter)}, lambda x: {unquoted})"
    )
    return f"(CASE WHEN {trim(line)} = '' THEN [] ELSE {fields} END)"


def typed_columns(schema: str) -> str:
    """Build a select list that casts the array ``f`` to a schema like ``name, amount double``."""
    converters = {
        "raw": lambda text: f"nullif({text}, '')",
        "string": to_string,
        "long": to_long,
        "double": to_double,
        "date": to_date,
        "unsupported": lambda _: "CAST(NULL AS DATE)",
    }
    columns = []
    for ordinal, field in enumerate(schema.split(", "), start=1):
        name, _, conversion = field.partition(" ")
        columns.append(
            f"{converters[conversion or 'string'](f'f[{ordinal}]')} AS {name}"
        )
    return ", ".join(columns)


def _select_with_path_parts(table: str) -> str:
    return f"""
    SELECT *, split_part(file_path, '/', 3) AS source, split_part(file_path, '/', 4) AS table_name,
        split_part(file_path, '/', 5) AS file_name
    FROM {table} WHERE regexp_full_match(file_path, '/landing/[^/]+/[^/]+/[^/]+')"""


FILES_CTES = f"""
files AS ({_select_with_path_parts("landing_files")}),
data_files AS (
    SELECT * FROM files WHERE file_name LIKE '%.csv' AND file_name[1] NOT IN ('_', '.'))"""

LAYOUTS_CTES = f"""
metas AS ({_select_with_path_parts("sidecars")}),
meta_lines AS (
    SELECT file_path, source, table_name, unnest(texts) AS text,
        CAST(generate_subscripts(texts, 1) AS INT) AS line_no
    FROM (SELECT *, string_split(sidecar_text, chr(10)) AS texts FROM metas)),
meta_tokens AS (
    SELECT file_path, source, table_name, line_no,
        CAST(row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS INT) AS ordinal,
        {to_string("split_part(text, '|', 1)")} AS field_name,
        lower({to_string("split_part(text, '|', 2)")}) AS type_token,
        {to_string("split_part(text, '|', 3)")} AS format_token
    FROM meta_lines WHERE {trim("text")} <> '' AND text NOT LIKE '#%'),
declared AS (
    SELECT *, lower(field_name) AS column_name,
        CASE WHEN field_name IN {FORCED_LONG_COLUMNS} OR type_token IN ('integer', 'long') THEN 'long'
            WHEN type_token IN ('double', 'date') THEN type_token
            WHEN type_token IS NOT NULL THEN 'string' END AS field_type,
        CASE WHEN field_type = 'date' THEN format_token END AS date_format
    FROM meta_tokens),
layouts AS (
    SELECT file_path, m.source, m.table_name, CAST(count(ordinal) AS INT) AS width,
        count(DISTINCT column_name) = count(*) AND count(field_type) = count(*)
            AND count(date_format) = count(*) FILTER (field_type = 'date') AS is_valid
    FROM metas m LEFT JOIN declared USING (file_path) GROUP BY ALL),
own_layouts AS (
    SELECT * FROM layouts
    QUALIFY file_path = min(file_path) OVER (PARTITION BY source, table_name))"""


def landing(source_pattern: str = "%", delimiter: str = ";") -> str:
    """Build the CTEs that read the sources matching the ``LIKE`` pattern ``source_pattern``.

    The output CTEs are ``read_tables``, ``read_fields``, ``read_files``, ``read_lines`` (all lines,
    with their fields as ``f``), ``records`` (well-formed lines) and ``cells`` (one row per value).
    """
    return f"""{FILES_CTES}, {LAYOUTS_CTES},
read_tables AS (
    SELECT file_path, table_name, width FROM layouts WHERE source LIKE '{source_pattern}'
    QUALIFY file_path = min(file_path) OVER (PARTITION BY table_name) AND is_valid),
read_fields AS (
    SELECT table_name, ordinal, field_name, column_name, field_type, date_format,
        coalesce(date_format <> 'YYYY-MM-DD', false) AS is_unsupported
    FROM declared WHERE file_path IN (SELECT file_path FROM read_tables)),
read_files AS (
    SELECT file_id, source, table_name, landed_at, width,
        (SELECT ordinal FROM read_fields c
         WHERE c.table_name = t.table_name AND column_name = 'line_type') AS type_at
    FROM data_files JOIN read_tables t USING (table_name) WHERE source LIKE '{source_pattern}'),
split_lines AS (
    SELECT *, {split("line_text", delimiter)} AS f
    FROM landing_lines JOIN read_files USING (file_id)),
read_lines AS (
    SELECT *, len(f) = width AS is_well_formed, f[type_at] = 'X' AS passes_filter FROM split_lines),
records AS (SELECT * FROM read_lines WHERE is_well_formed),
texts AS (
    SELECT file_id, line_no, source, landed_at, c.*, {to_string("f[ordinal]")} AS text
    FROM records JOIN read_fields c USING (table_name)),
converted AS (
    SELECT *,
        CASE WHEN field_type = 'string' THEN text END AS as_string,
        CASE WHEN field_type = 'long' THEN {to_long("text")} END AS as_long,
        CASE WHEN field_type = 'double' THEN {to_double("text")} END AS as_double,
        CASE WHEN date_format = 'YYYY-MM-DD' THEN {to_date("text")} END AS as_date
    FROM texts),
cells AS (
    SELECT *,
        as_string IS NULL AND as_long IS NULL AND as_double IS NULL AND as_date IS NULL AS is_null,
        is_null AND text IS NOT NULL AND NOT is_unsupported AS has_failed
    FROM converted)"""


LANDING_CTES = landing()

MOVEMENTS = f"""{LANDING_CTES},
movements AS (
    SELECT file_id, line_no, source, landed_at, passes_filter, {typed_columns(MOVEMENT_FIELDS)}
    FROM records WHERE table_name = 'MOVEMENTS')"""

LATEST_ACCOUNT_ROWS_CTES = f"""{LANDING_CTES},
last_account_rows AS (
    SELECT * FROM (
        SELECT {typed_columns(ACCOUNT_FIELDS)}, landed_at, file_id, line_no
        FROM records WHERE table_name = 'ACCOUNTS' AND passes_filter)
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1)"""

LAKE_CTES = f"""
folders AS (
    SELECT split_part(file_path, '/', 3) AS table_name,
        split_part(file_path, '/', 4) AS folder_name,
        {parse_folder_date("split_part(file_path, '/', 4)")} AS snapshot_date,
        bool_or(split_part(file_path, '/', 5) = '_SUCCESS') AS has_marker
    FROM snapshot_files WHERE regexp_full_match(file_path, '/lake/[^/]+/[^/]+/[^/]+') GROUP BY ALL),
finished AS (
    SELECT folder_name, snapshot_date, row_number() OVER (ORDER BY snapshot_date DESC) AS age
    FROM folders WHERE table_name = 'ACCOUNTS' AND has_marker AND snapshot_date IS NOT NULL),
stored_accounts AS (
    SELECT * EXCLUDE (folder_name) FROM finished JOIN account_snapshots USING (folder_name))"""

LOSS_COLUMNS = """csv_lines - parquet_rows AS lines_in_error,
    (csv_lines - parquet_rows) / nullif(csv_lines, 0) AS error_rate"""
