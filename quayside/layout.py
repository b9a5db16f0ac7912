"""Table layouts: the schemas (ordered, typed fields) declared in sidecar files."""

from __future__ import annotations

import dataclasses
from collections.abc import Collection, Iterator

from quayside.errors import LayoutError
from quayside.functions.padding import PADDING

# ID columns shared across tables. Always 64-bit integers, regardless of the declared type.
FORCED_LONG_NAMES = (
    "I_UNIQ_KPI",
    "I_REGRP_KPI",
    "I_UNIQ_KPI_JURID_M",
    "ID_RP_GA",
    "ID_RP_PERS",
    "ID_RP_EJ",
    "ID_RP_PERS_LG",
)

# Maps lowercase sidecar type tokens to their resolved types.
# Any other token resolves to "string".
TYPE_TOKENS = {
    "string": "string",
    "integer": "long",
    "long": "long",
    "double": "double",
    "date": "date",
}

# The only supported date format, in sidecar notation.
SUPPORTED_DATE_FORMAT = "YYYY-MM-DD"

# The field that holds a line's record type, and the record type that each named filter keeps.
RECORD_TYPE_FIELD = "LINE_TYPE"
RECORD_FILTERS = {"R3": "X"}


@dataclasses.dataclass(frozen=True)
class Separators:
    """The line and token separators of a sidecar file."""

    line: str = "\n"
    token: str = "|"

    def __post_init__(self) -> None:
        if not (self.line and self.token) or self.line in self.token:
            raise ValueError(
                "a sidecar needs two different separators, and neither may be empty"
            )


@dataclasses.dataclass(frozen=True)
class Field:
    """A field with its resolved type. Values missing from a malformed sidecar are empty strings."""

    name: str
    type: str = "string"
    date_format: str = ""
    line_no: int | None = dataclasses.field(default=None, compare=False)

    @classmethod
    def declare(
        cls,
        name: str,
        type_token: str = "string",
        date_format: str = SUPPORTED_DATE_FORMAT,
        long_names: Collection[str] = FORCED_LONG_NAMES,
        line_no: int | None = None,
    ) -> Field:
        """Create a field, resolving its type using the sidecar rules."""
        declared_type = type_token and TYPE_TOKENS.get(type_token.lower(), "string")
        resolved_type = "long" if name in long_names else declared_type
        return cls(
            name, resolved_type, date_format if resolved_type == "date" else "", line_no
        )

    @property
    def column_name(self) -> str:
        return self.name.lower()

    @property
    def conversion(self) -> str:
        """The conversion to apply: the field's type, or ``unsupported`` (values become null)."""
        if self.type == "date" and self.date_format != SUPPORTED_DATE_FORMAT:
            return "unsupported"
        return self.type

    @property
    def can_fail(self) -> bool:
        """Whether converting a value to this field's type can fail."""
        return self.conversion in ("long", "double", "date")

    @property
    def is_record_type(self) -> bool:
        return self.column_name == RECORD_TYPE_FIELD.lower()


@dataclasses.dataclass(frozen=True)
class Layout:
    """A table's ordered fields. Equality compares the fields and ignores ``origin``."""

    fields: tuple[Field, ...]
    origin: str = dataclasses.field(default="the layout", compare=False)

    @classmethod
    def of(cls, *fields: Field) -> Layout:
        return cls(fields).require_valid()

    @classmethod
    def parse(
        cls,
        sidecar_text: str,
        origin: str = "the layout",
        long_names: Collection[str] = FORCED_LONG_NAMES,
        separators: Separators = Separators(),
    ) -> Layout:
        """Parse a sidecar into a layout without validating it; see :attr:`problem`."""
        fields = []
        for line_no, line in enumerate(sidecar_text.split(separators.line), start=1):
            if line.strip(PADDING) and not line.startswith("#"):
                tokens = (
                    token.strip(PADDING)
                    for token in [*line.split(separators.token), "", ""][:3]
                )
                fields.append(Field.declare(*tokens, long_names, line_no))
        return cls(tuple(fields), origin)

    def __iter__(self) -> Iterator[Field]:
        return iter(self.fields)

    @property
    def width(self) -> int:
        return len(self.fields)

    @property
    def column_names(self) -> list[str]:
        return [field.column_name for field in self]

    @property
    def problem(self) -> str | None:
        """The first validation error, or ``None`` if the layout is valid."""
        if not self.fields:
            return "no field is declared"
        seen_names = set()
        for ordinal, field in enumerate(self, start=1):
            location = f"line {field.line_no}" if field.line_no else f"field {ordinal}"
            if not field.name:
                return f"{location} has no name"
            if not field.type:
                return f"{location} gives no type for {field.name}"
            if field.type == "date" and not field.date_format:
                return f"{location} gives no date format for {field.name}"
            if field.column_name in seen_names:
                return f"{location} repeats the name {field.column_name}"
            seen_names.add(field.column_name)
        return None

    def require_valid(self) -> Layout:
        if self.problem:
            raise LayoutError(f"{self.origin} is invalid: {self.problem}")
        return self

    def require_filterable(self, record_filter: str | None) -> Layout:
        if record_filter in RECORD_FILTERS and not any(
            field.is_record_type for field in self
        ):
            raise LayoutError(
                f"{self.origin} has no {RECORD_TYPE_FIELD} field for filter {record_filter}"
            )
        return self
