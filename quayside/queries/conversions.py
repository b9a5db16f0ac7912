"""Jobs that clean and cast the person, entity and other tables that arrive split into columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.layout import Field, Layout
from quayside.operators import cleaning, temporal
from quayside.queries import sql
from quayside.queries.settings import RECORD_FILTER
from quayside.sources.tables import read_table

PERSON_LAYOUT = Layout.of(
    Field.declare("LINE_TYPE"),
    Field.declare("I_UNIQ_KPI"),
    Field.declare("I_REGRP_KPI"),
    Field.declare("ID_RP_PERS"),
    Field.declare("ID_RP_PERS_LG"),
    Field.declare("FULL_NAME"),
    Field.declare("BORN_ON", "date"),
    Field.declare("DEPENDENTS", "integer"),
    Field.declare("INCOME", "double"),
    Field.declare("UPDATED_ON", "date"),
    Field.declare("REMARK"),
)


def _read_persons(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_persons").select("record_no", *columns)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the persons table: trim, convert blanks to null, cast and drop undeclared columns."""
    persons_df = read_table(spark, data_dir, "raw_persons")
    return cleaning.clean_table(persons_df, PERSON_LAYOUT, keep=["record_no"])


CLEAN_TABLE_SQL = f"""
SELECT record_no,
    {sql.to_string("line_type")} AS line_type,
    {sql.to_long("i_uniq_kpi")} AS i_uniq_kpi,
    {sql.to_long("i_regrp_kpi")} AS i_regrp_kpi,
    {sql.to_long("id_rp_pers")} AS id_rp_pers,
    {sql.to_long("id_rp_pers_lg")} AS id_rp_pers_lg,
    {sql.to_string("full_name")} AS full_name,
    {sql.to_date("born_on")} AS born_on,
    {sql.to_long("dependents")} AS dependents,
    {sql.to_double("income")} AS income,
    {sql.to_date("updated_on")} AS updated_on,
    {sql.to_string("remark")} AS remark
FROM raw_persons
"""


def filter_record_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw person records whose record type is exactly X."""
    return cleaning.filter_record_type(
        read_table(spark, data_dir, "raw_persons"), RECORD_FILTER
    )


FILTER_RECORD_TYPE_SQL = "SELECT * FROM raw_persons WHERE line_type = 'X'"


def trim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the padding from every string column of the entities table."""
    return cleaning.trim_columns(read_table(spark, data_dir, "raw_entities"))


_ENTITY_TEXTS = "COLUMNS(* EXCLUDE (record_no))"

TRIM_COLUMNS_SQL = f"SELECT record_no, {sql.trim(_ENTITY_TEXTS)} FROM raw_entities"


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert blank values to null in every string column of the entities table."""
    return cleaning.blank_to_null(read_table(spark, data_dir, "raw_entities"))


BLANK_TO_NULL_SQL = f"""
SELECT record_no, CASE WHEN {sql.trim(_ENTITY_TEXTS)} <> '' THEN {_ENTITY_TEXTS} END
FROM raw_entities
"""


def trim_and_null_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trimmed and blank-to-null versions of persons' names and remarks side by side."""
    string_cols = ("full_name", "remark")
    trimmed_cols = {f"{name}_trimmed": F.col(name) for name in string_cols}
    nullified_cols = {f"{name}_or_null": F.col(name) for name in string_cols}
    return (
        _read_persons(spark, data_dir, *string_cols)
        .withColumns(trimmed_cols | nullified_cols)
        .drop(*string_cols)
        .transform(cleaning.trim_columns, trimmed_cols)
        .transform(cleaning.blank_to_null, nullified_cols)
    )


TRIM_AND_NULL_BLANKS_SQL = f"""
SELECT record_no,
    {sql.trim("full_name")} AS full_name_trimmed,
    {sql.trim("remark")} AS remark_trimmed,
    CASE WHEN full_name_trimmed <> '' THEN full_name END AS full_name_or_null,
    CASE WHEN remark_trimmed <> '' THEN remark END AS remark_or_null
FROM raw_persons
"""


def parse_long_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse persons' holder IDs, person IDs and dependent counts as 64-bit integers."""
    long_cols = ("i_uniq_kpi", "id_rp_pers", "dependents")
    return cleaning.parse_long_columns(
        _read_persons(spark, data_dir, *long_cols), long_cols
    )


PARSE_LONG_COLUMNS_SQL = f"""
SELECT record_no,
    {sql.to_long("i_uniq_kpi")} AS i_uniq_kpi,
    {sql.to_long("id_rp_pers")} AS id_rp_pers,
    {sql.to_long("dependents")} AS dependents
FROM raw_persons
"""


def parse_double_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse persons' incomes as doubles, accepting a comma or a dot as the decimal separator."""
    return cleaning.parse_double_columns(
        _read_persons(spark, data_dir, "income"), ["income"]
    )


PARSE_DOUBLE_COLUMNS_SQL = (
    f"SELECT record_no, {sql.to_double('income')} AS income FROM raw_persons"
)


def parse_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse persons' dates leniently, as the load does: out-of-range days and months roll over."""
    date_cols = ("born_on", "updated_on")
    return cleaning.parse_date_columns(
        _read_persons(spark, data_dir, *date_cols), date_cols
    )


PARSE_DATE_COLUMNS_SQL = f"""
SELECT record_no, {sql.to_date("born_on")} AS born_on, {sql.to_date("updated_on")} AS updated_on
FROM raw_persons
"""


def iso_to_temporal(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse entities' ISO registration dates and label each as valid, invalid or missing.

    If ``strict`` is true, an invalid value fails the job instead.
    """
    raw_date = F.col("registered_on")
    parse_status = F.when(raw_date.isNull(), "missing").when(
        F.isnull("registered_date"), "invalid"
    )
    return (
        read_table(spark, data_dir, "raw_entities")
        .withColumn("registered_date", raw_date)
        .transform(temporal.iso_to_temporal, ["registered_date"], "date", strict)
        .withColumn("registered_at", F.col("registered_date"))
        .transform(temporal.convert_date_timestamp, ["registered_at"], "timestamp")
        .withColumn("verdict", parse_status.otherwise("valid"))
        .select("record_no", "verdict", "registered_date", "registered_at")
    )


ISO_TO_TEMPORAL_SQL = rf"""
WITH parts AS (
    SELECT record_no, registered_on,
        CASE WHEN regexp_full_match(registered_on, '\d{{4}}(-\d\d?(-\d\d?)?)?')
            THEN CAST(string_split(registered_on, '-') AS INT[]) END AS p
    FROM raw_entities),
days AS (
    SELECT *, {sql.try_make_date("p[1]", "coalesce(p[2], 1)", "coalesce(p[3], 1)")} AS d FROM parts)
SELECT record_no,
    CASE WHEN registered_on IS NULL THEN 'missing' WHEN d IS NULL THEN 'invalid'
        ELSE 'valid' END AS verdict,
    d AS registered_date, CAST(d AS TIMESTAMP) AS registered_at
FROM days
"""


def parts_to_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each entity's fiscal year-end date from its year, month and day columns."""
    date_part_cols = ("closing_year", "closing_month", "closing_day")
    return (
        read_table(spark, data_dir, "raw_entities")
        .transform(temporal.parts_to_temporal, *date_part_cols, "closing_date")
        .select("record_no", "closing_date", F.col("closing_date").alias("closing_at"))
        .transform(temporal.convert_date_timestamp, ["closing_at"], "timestamp")
    )


PARTS_TO_TEMPORAL_SQL = f"""
WITH parts AS (
    SELECT record_no, {sql.to_long("closing_year")} AS y, {sql.to_long("closing_month")} AS m,
        {sql.to_long("closing_day")} AS d
    FROM raw_entities)
SELECT record_no, {sql.try_make_date("y", "m", "d")} AS closing_date,
    CAST(closing_date AS TIMESTAMP) AS closing_at
FROM parts
"""


def convert_date_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each event's date and its start-of-day timestamp, without a time zone."""
    return (
        read_table(spark, data_dir, "events")
        .withColumnRenamed("ts", "event_date")
        .transform(temporal.convert_date_timestamp, ["event_date"], "date")
        .withColumn("day_start", F.col("event_date"))
        .transform(temporal.convert_date_timestamp, ["day_start"], "timestamp")
    )


CONVERT_DATE_TIMESTAMP_SQL = """
SELECT event_id, CAST(ts AS DATE) AS event_date, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS day_start
FROM events
"""
