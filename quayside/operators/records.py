"""Parse physical lines into table rows without a shuffle, in both batch and streaming queries.

The input is any DataFrame with a ``line_text`` column. A non-blank line is *well-formed* if it has
exactly as many fields as its layout, and *malformed* otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.errors import LayoutError
from quayside.functions.delimited import DEFAULT_DELIMITER, count_fields, split_fields
from quayside.functions.expressions import column, sql_column_ref, quoted, select_sql
from quayside.functions.padding import is_blank
from quayside.layout import Field, Layout
from quayside.operators.cleaning import clean_table, filter_record_type, parse_failures

# Field names are trimmed, so the leading space prevents name collisions.
_FAILED_PREFIX = " failed "
_RAW_FIELDS = " raw fields"


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, even if a filter references it.

    Predicate pushdown copies projected expressions into the filter, evaluating them twice. Spark
    does not do this for a generator's output.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def count_line_fields(delimiter: str = DEFAULT_DELIMITER) -> Column:
    """Return the number of fields in ``line_text``, or null if the line is blank."""
    return F.when(~is_blank("line_text"), count_fields(F.col("line_text"), delimiter))


def with_fields(lines: DataFrame, delimiter: str = DEFAULT_DELIMITER) -> DataFrame:
    """Add ``fields``, the array of the line's unquoted fields. It is empty for a blank line."""
    split = split_fields(F.col("line_text"), delimiter)
    fields = F.when(is_blank("line_text"), F.array()).otherwise(split)
    return with_column_once(lines, "fields", fields)


def _select_well_formed(
    lines: DataFrame, layout: Layout, keep: Sequence[str], field_template: str
) -> DataFrame:
    """Select the lines whose field count matches the layout, with one column per field.

    ``field_template`` is a SQL expression with a placeholder for the field index.
    """
    if collisions := sorted(
        set(keep).intersection(layout.require_valid().column_names)
    ):
        raise LayoutError(
            f"{layout.origin} declares {', '.join(collisions)}, which this job adds"
        )
    select_exprs = {name: sql_column_ref(name) for name in keep}
    select_exprs |= {
        field.name: field_template.format(i) for i, field in enumerate(layout)
    }
    return select_sql(lines.filter(f"size(fields) = {layout.width}"), select_exprs)


def drop_malformed(
    lines: DataFrame,
    layout: Layout,
    delimiter: str = DEFAULT_DELIMITER,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the raw table: one row per well-formed line and one string column per layout field.

    Empty fields are null. The columns named in ``keep`` come first.
    """
    return _select_well_formed(
        with_fields(lines, delimiter), layout, keep, "nullif(get(fields, {}), '')"
    )


def load_fields(
    lines: DataFrame,
    layout: Layout,
    record_filter: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Load typed rows like :func:`load_rows`, from lines that are already split into ``fields``."""
    raw = _select_well_formed(
        lines, layout.require_filterable(record_filter), keep, "get(fields, {})"
    )
    return clean_table(filter_record_type(raw, record_filter), layout, keep)


def load_rows(
    lines: DataFrame,
    layout: Layout,
    delimiter: str = DEFAULT_DELIMITER,
    record_filter: str | None = None,
    keep: Sequence[str] = (),
    add: dict[str, Column] | None = None,
) -> DataFrame:
    """Load the typed table: drop blank and malformed lines, filter by record type, then clean.

    ``add`` defines extra output columns, derived from the line and its raw ``fields``.
    """
    split_lines = with_fields(lines, delimiter)
    if add:
        split_lines = split_lines.withColumns(add)
        keep = [*keep, *add]
    return load_fields(split_lines, layout, record_filter, keep)


def load_with_failed_lines(
    lines: DataFrame,
    layout: Layout,
    delimiter: str = DEFAULT_DELIMITER,
    record_filter: str | None = None,
) -> DataFrame:
    """Load rows like :func:`load_rows`, appending the columns :func:`extract_failed_lines` reads.

    Those columns hold the source line if a non-blank value loaded as null, and are null otherwise.
    """
    # Codegen puts the conversions and the split in separate methods only if every column is
    # referenced twice. A single combined method would be too large for the JVM to JIT-compile.
    source_cols = {
        _FAILED_PREFIX + name: F.greatest(column(name), column(name))
        for name in lines.columns
    }
    extra_cols = source_cols | {_RAW_FIELDS: F.col("fields")}
    rows = load_rows(lines, layout, delimiter, record_filter, add=extra_cols)

    def build_failure_predicate(position: int, field: Field) -> str:
        raw = f"get({sql_column_ref(_RAW_FIELDS)}, {position})"
        return (
            f"({sql_column_ref(field.column_name)} IS NULL AND NOT {is_blank.sql(raw)})"
        )

    predicates = [
        build_failure_predicate(position, field)
        for position, field in enumerate(layout)
        if field.can_fail
    ]
    has_failed = " OR ".join(predicates) or "false"
    select_exprs = {name: sql_column_ref(name) for name in layout.column_names}
    select_exprs |= {
        name: f"if({has_failed}, {sql_column_ref(name)}, NULL)" for name in source_cols
    }
    return select_sql(rows, select_exprs)


def extract_failed_lines(loaded: DataFrame) -> DataFrame:
    """Return the lines captured by :func:`load_with_failed_lines`, with original column names."""
    failed_cols = [name for name in loaded.columns if name.startswith(_FAILED_PREFIX)]
    lines = loaded.select(
        *(column(name).alias(name.removeprefix(_FAILED_PREFIX)) for name in failed_cols)
    )
    return lines.filter(F.isnotnull("line_text"))


def failed_values(
    lines: DataFrame,
    layout: Layout,
    delimiter: str = DEFAULT_DELIMITER,
    record_filter: str | None = None,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Return one row per non-blank value that :func:`load_rows` loads as null."""
    # Field names are trimmed, so the leading space prevents a name collision.
    struct_col = " kept"
    packed = lines.select(F.struct(*map(quoted, keep)).alias(struct_col), "line_text")
    raw = drop_malformed(
        packed, layout.require_filterable(record_filter), delimiter, [struct_col]
    )
    failures = parse_failures(
        filter_record_type(raw, record_filter), layout, [struct_col]
    )
    return failures.select(f"{quoted(struct_col)}.*", "*").drop(struct_col)


def count_loadable(
    lines: DataFrame,
    layout: Layout,
    delimiter: str = DEFAULT_DELIMITER,
    record_filter: str | None = None,
) -> int:
    """Count the rows :func:`load_rows` would return. Lines are split only if there is a filter."""
    if record_filter is None:
        with_field_count = with_column_once(
            lines, "found_fields", count_line_fields(delimiter)
        )
        return with_field_count.filter(f"found_fields = {layout.width}").count()
    return load_rows(lines, layout, delimiter, record_filter).count()
