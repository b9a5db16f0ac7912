"""Table discovery and schema validation from sidecar files, before any data is read."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.errors import UnknownTableError
from quayside.layout import FORCED_LONG_NAMES, SUPPORTED_DATE_FORMAT, TYPE_TOKENS
from quayside.selection import parse_selection
from quayside.sources.archive import FOLDER
from quayside.sources.sidecars import parse_field_lines, select_folder_sidecars


def discover_tables(
    sidecars: DataFrame, data_files: DataFrame, selection: str | None = None
) -> DataFrame:
    """List the selected tables' sidecars, with ``is_leading`` and each folder's data file count.

    Raises:
        UnknownTableError: If an entry of the selection matches no sidecar.
    """
    if selection is not None:
        entries = parse_selection(selection)
        matches = [F.col("table_name").rlike(entry.regex) for entry in entries]
        match_flags = sidecars.agg(*map(F.bool_or, matches)).first()
        if unmatched := [
            entry.text for entry, matched in zip(entries, match_flags) if not matched
        ]:
            raise UnknownTableError(
                f"no sidecar matches {', '.join(map(repr, unmatched))}"
            )
        sidecars = sidecars.filter(F.array_contains(F.array(*matches), True))
    leading_path = F.min("file_path").over(Window.partitionBy("table_name"))
    return sidecars.join(data_files.groupBy(*FOLDER).count(), FOLDER, "left").select(
        "file_path",
        *FOLDER,
        (F.col("file_path") == leading_path).alias("is_leading"),
        F.zeroifnull("count").alias("data_files"),
    )


def _validate_field_lines(
    sidecars: DataFrame, long_names: Collection[str]
) -> DataFrame:
    """Parse the field lines and add the first applicable ``error`` and ``warning`` to each."""
    field_name, type_token, date_format = map(
        F.col, ("field_name", "type_token", "date_format")
    )
    name_window = Window.partitionBy("file_path", "column_name").orderBy("line_no")
    long_tokens = [
        token for token, field_type in TYPE_TOKENS.items() if field_type == "long"
    ]
    error = (
        F.when(F.isnull("line_no"), "no_fields")
        .when(field_name.isNull(), "missing_name")
        .when(F.isnull("field_type"), "missing_type")
        .when(
            (F.col("field_type") == "date") & date_format.isNull(),
            "missing_date_format",
        )
        .when(F.row_number().over(name_window) > 1, "duplicate_name")
    )
    warning = (
        F.when(
            field_name.isin(*long_names) & ~type_token.isin(long_tokens),
            "type_overridden",
        )
        .when(~type_token.isin(*TYPE_TOKENS), "unknown_type")
        .when(date_format != SUPPORTED_DATE_FORMAT, "unsupported_date_format")
    )
    return parse_field_lines(sidecars, long_names).withColumns(
        {"error": error, "warning": warning}
    )


def validate_sidecars(
    sidecars: DataFrame, long_names: Collection[str] = FORCED_LONG_NAMES
) -> DataFrame:
    """Return one row per sidecar line that has a validation problem.

    An ``error`` would fail a run; a ``warning`` would silently change a column's type or leave it
    entirely null. A sidecar with no fields is reported at line 0.
    """
    return (
        _validate_field_lines(sidecars, long_names)
        .select(
            "file_path",
            F.zeroifnull("line_no").alias("line_no"),
            F.coalesce("error", "warning").alias("problem"),
            F.when(F.isnull("error"), "warning").otherwise("error").alias("severity"),
        )
        .filter(F.isnotnull("problem"))
    )


def summarize_folder_layouts(
    sidecars: DataFrame, long_names: Collection[str] = FORCED_LONG_NAMES
) -> DataFrame:
    """For each folder with a sidecar, return its own layout's ``width`` and ``is_valid`` flag."""
    return (
        _validate_field_lines(select_folder_sidecars(sidecars), long_names)
        .groupBy(*FOLDER)
        .agg(F.max("ordinal").alias("width"), (F.count("error") == 0).alias("is_valid"))
    )


def find_sidecar_conflicts(
    sidecars: DataFrame, long_names: Collection[str] = FORCED_LONG_NAMES
) -> DataFrame:
    """Return the columns where a valid sidecar differs from its table's valid leading layout.

    A run over all sources parses every file with the leading layout, so each conflict is a column
    that would be loaded in the wrong position, with the wrong type, or not at all.
    """
    field_struct = F.struct("column_name", "ordinal", "field_type", "date_format")
    layouts_df = (
        _validate_field_lines(sidecars, long_names)
        .groupBy("file_path", "table_name")
        .agg(
            F.when(F.count("error") == 0, F.collect_list(field_struct)).alias("fields")
        )
    )
    own_fields = F.map_from_arrays("fields.column_name", "fields")
    leading_fields = F.first(own_fields).over(
        Window.partitionBy("table_name").orderBy("file_path")
    )
    field_pairs = F.map_zip_with(
        "leading",
        "own",
        lambda _, leading, own: F.struct(leading.alias("leading"), own.alias("own")),
    )
    columns_df = (
        layouts_df.withColumns({"own": own_fields, "leading": leading_fields})
        .select(
            "file_path",
            "table_name",
            F.explode(field_pairs).alias("column_name", "sides"),
        )
        .select("file_path", "table_name", "column_name", "sides.*")
    )

    def differs(attribute: str):
        return ~F.col(f"leading.{attribute}").eqNullSafe(F.col(f"own.{attribute}"))

    difference = (
        F.when(F.isnull("leading"), "extra")
        .when(F.isnull("own"), "missing")
        .when(differs("field_type") | differs("date_format"), "retyped")
        .when(differs("ordinal"), "moved")
    )
    return columns_df.select(
        "file_path",
        "table_name",
        "column_name",
        difference.alias("difference"),
        F.col("leading.ordinal").alias("leading_ordinal"),
        F.col("own.ordinal").alias("own_ordinal"),
        F.col("leading.field_type").alias("leading_type"),
        F.col("own.field_type").alias("own_type"),
    ).filter(F.isnotnull("difference"))
