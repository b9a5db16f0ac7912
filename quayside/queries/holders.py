"""Jobs on the join keys that link the loaded tables to the person and entity registers."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.convert import is_finite
from quayside.operators import graphs, keys
from quayside.operators.cleaning import parse_long_columns
from quayside.operators.joins import get_latest_per_key
from quayside.queries import sql
from quayside.queries.settings import RECORD_FILTER
from quayside.sources.archive import LandingArchive
from quayside.sources.tables import read_table

HOLDER = "i_uniq_kpi"
PARENT = "i_uniq_kpi_jurid_m"
PERSON_IDENTIFIERS = (HOLDER, "id_rp_pers", "id_rp_pers_lg")

# Tables that reference a holder, mapped to (record key, columns needed by holder_overview).
HOLDINGS = {
    "ACCOUNTS": ("account_id", ["balance"]),
    "CARDS": ("card_id", []),
    "LOANS": ("loan_id", ["lent_amount"]),
    "MOVEMENTS": ("movement_id", ["amount", "booked_on"]),
}


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holder, person and entity keys in loaded rows that have no match in the registers."""
    persons = read_table(spark, data_dir, "raw_persons")
    entities = read_table(spark, data_dir, "raw_entities")
    registers = {
        "I_UNIQ_KPI": [persons, entities],
        "ID_RP_PERS": [persons],
        "ID_RP_EJ": [entities],
    }
    return keys.find_orphan_keys(LandingArchive.open(spark, data_dir), registers)


ORPHAN_KEYS_SQL = f"""
WITH {sql.LANDING_CTES},
known (field_name, as_long) AS (
    SELECT 'I_UNIQ_KPI', {sql.to_long("i_uniq_kpi")} FROM raw_persons
    UNION SELECT 'I_UNIQ_KPI', {sql.to_long("i_uniq_kpi")} FROM raw_entities
    UNION SELECT 'ID_RP_PERS', {sql.to_long("id_rp_pers")} FROM raw_persons
    UNION SELECT 'ID_RP_EJ', {sql.to_long("id_rp_ej")} FROM raw_entities)
SELECT table_name, column_name, as_long AS key_value, count(*) AS row_count
FROM cells ANTI JOIN known USING (field_name, as_long)
WHERE field_name IN ('I_UNIQ_KPI', 'ID_RP_PERS', 'ID_RP_EJ') AND as_long IS NOT NULL GROUP BY ALL
"""


def join_on_forced_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each movement to its holder, preferring a person match over an entity match."""
    registers = [
        ("person", read_table(spark, data_dir, "raw_persons"), "full_name"),
        ("entity", read_table(spark, data_dir, "raw_entities"), "legal_name"),
    ]
    columns = ("movement_id", HOLDER, "amount")
    movements = LandingArchive.open(spark, data_dir).rows("MOVEMENTS").select(*columns)
    joined = keys.attach_holders(movements, HOLDER, registers)
    return joined.select(*columns, "holder_kind", "holder_name")


JOIN_ON_FORCED_KEYS_SQL = f"""
WITH {sql.MOVEMENTS},
registered (i_uniq_kpi, record_no, holder_kind, holder_name) AS (
    SELECT {sql.to_long("i_uniq_kpi")}, record_no, 'person', {sql.to_string("full_name")}
    FROM raw_persons
    UNION ALL
    SELECT {sql.to_long("i_uniq_kpi")}, record_no, 'entity', {sql.to_string("legal_name")}
    FROM raw_entities),
holders AS (
    SELECT * FROM registered
    QUALIFY row_number() OVER (
        PARTITION BY i_uniq_kpi ORDER BY holder_kind DESC, record_no DESC) = 1)
SELECT movement_id, i_uniq_kpi, amount, holder_kind, holder_name
FROM movements LEFT JOIN holders USING (i_uniq_kpi)
"""


def holder_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accounts, cards, loans and movements per holder, deduplicating re-sent records.

    For each record key, the latest type X record by arrival order supplies all values, including
    the holder. Sums exclude NaN and infinities. The tables are unioned and aggregated rather than
    joined, so skewed holder keys are partially aggregated before the shuffle.
    """
    archive = LandingArchive.open(spark, data_dir)
    latest_dfs = (
        keys.get_latest_rows(archive, table, key, [HOLDER, *columns], RECORD_FILTER)
        for table, (key, columns) in HOLDINGS.items()
    )
    union_by_name = functools.partial(DataFrame.unionByName, allowMissingColumns=True)

    def sum_finite(name: str, condition: Column | bool = True) -> Column:
        return F.zeroifnull(F.sum(F.when(is_finite(name) & condition, F.col(name))))

    by_holder = (
        functools.reduce(union_by_name, latest_dfs)
        .filter(F.isnotnull(HOLDER))
        .groupBy(HOLDER)
    )
    return by_holder.agg(
        *(F.count(key).alias(table.lower()) for table, (key, _) in HOLDINGS.items()),
        sum_finite("balance").alias("total_balance"),
        sum_finite("lent_amount").alias("total_lent"),
        sum_finite("amount", F.col("amount") > 0).alias("money_in"),
        sum_finite("amount", F.col("amount") < 0).alias("money_out"),
        F.max("booked_on").alias("last_booked_on"),
    )


_STANDING_ROWS = " UNION ALL BY NAME ".join(
    f"""(
    SELECT {sql.typed_columns(fields)} FROM records
    WHERE table_name = '{table}' AND passes_filter AND {HOLDINGS[table][0]} IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {HOLDINGS[table][0]} ORDER BY (landed_at, file_id, line_no) DESC) = 1)"""
    for table, fields in {
        "ACCOUNTS": sql.ACCOUNT_FIELDS,
        "CARDS": "line_type, card_id long, card_account long, i_uniq_kpi long",
        "LOANS": sql.LOAN_FIELDS,
        "MOVEMENTS": sql.MOVEMENT_FIELDS.replace("account_id", "booked_account"),
    }.items()
)

HOLDER_OVERVIEW_SQL = f"""
WITH {sql.LANDING_CTES}
SELECT i_uniq_kpi, count(account_id) AS accounts, count(card_id) AS cards,
    count(loan_id) AS loans, count(movement_id) AS movements,
    coalesce(sum(balance) FILTER (isfinite(balance)), 0) AS total_balance,
    coalesce(sum(lent_amount) FILTER (isfinite(lent_amount)), 0) AS total_lent,
    coalesce(sum(amount) FILTER (isfinite(amount) AND amount > 0), 0) AS money_in,
    coalesce(sum(amount) FILTER (isfinite(amount) AND amount < 0), 0) AS money_out,
    max(booked_on) AS last_booked_on
FROM ({_STANDING_ROWS}) WHERE i_uniq_kpi IS NOT NULL GROUP BY i_uniq_kpi
"""


def entity_top_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entity's top-level parent, using the latest record of every entity."""
    entities = parse_long_columns(
        read_table(spark, data_dir, "raw_entities"), [HOLDER, PARENT]
    )
    records = entities.select(HOLDER, PARENT, "record_no").filter(F.isnotnull(HOLDER))
    return graphs.find_top_parents(
        get_latest_per_key(records, [HOLDER], ["record_no"]), HOLDER, PARENT
    )


ENTITY_TOP_PARENT_SQL = f"""
WITH RECURSIVE links AS (
    SELECT {sql.to_long(HOLDER)} AS node, {sql.to_long(PARENT)} AS parent
    FROM raw_entities WHERE node IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY node ORDER BY record_no DESC) = 1),
descent AS (
    SELECT node, node AS top_parent, 0 AS depth FROM links
    WHERE parent IS NULL OR parent = node OR parent NOT IN (SELECT node FROM links)
    UNION ALL
    SELECT links.node, top_parent, depth + 1 FROM descent JOIN links ON parent = descent.node
    WHERE parent <> links.node)
SELECT node AS i_uniq_kpi, top_parent, depth FROM links LEFT JOIN descent USING (node)
"""


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster person records into connected components linked by shared holder or person IDs."""
    persons = parse_long_columns(
        read_table(spark, data_dir, "raw_persons"), PERSON_IDENTIFIERS
    )
    return graphs.cluster_records(persons, "record_no", PERSON_IDENTIFIERS)


PERSON_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE identifiers (record_no, kind, number) AS (
    SELECT record_no, 1, {sql.to_long("i_uniq_kpi")} FROM raw_persons
    UNION ALL SELECT record_no, 2, {sql.to_long("id_rp_pers")} FROM raw_persons
    UNION ALL SELECT record_no, 3, {sql.to_long("id_rp_pers_lg")} FROM raw_persons),
ties AS (
    SELECT record_no AS a, min(record_no) OVER (PARTITION BY kind, number) AS b
    FROM identifiers WHERE number IS NOT NULL),
edges AS (SELECT DISTINCT unnest([a, b]) AS here, unnest([b, a]) AS there FROM ties),
reached AS (
    SELECT record_no AS origin, record_no FROM raw_persons
    WHERE record_no NOT IN (SELECT a FROM ties WHERE b < a)
    UNION
    SELECT origin, there FROM reached JOIN edges ON here = record_no)
SELECT record_no, min(origin) AS cluster_id,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_records
FROM reached GROUP BY record_no
"""
