"""Plain Python reference implementations of the parsing rules, for testing the Spark expressions."""

from __future__ import annotations

import datetime
import re

PADDING = "".join(map(chr, range(0x21)))


def parse_line(line: str, delimiter: str = ";") -> tuple[list[str], bool]:
    """Return the line's fields and whether it ends inside an unclosed quote."""
    fields, state, pos = [[]], "start", 0
    while pos < len(line):
        char = line[pos]
        if state == "quoted":
            if line.startswith('""', pos):
                fields[-1].append('"')
                pos += 1
            elif char == '"':
                state = "plain"
            else:
                fields[-1].append(char)
        elif char == delimiter:
            fields.append([])
            state = "start"
        elif state == "start" and char == '"':
            state = "quoted"
            if pos == len(line) - 1:
                fields[-1].append('"')
        else:
            fields[-1].append(char)
            state = "plain"
        pos += 1
    return ["".join(field) for field in fields], state == "quoted"


def is_well_formed(text: str, width: int) -> bool:
    return bool(text.strip(PADDING)) and len(parse_line(text)[0]) == width


def to_long(text: str) -> int | None:
    text = text.strip(PADDING)
    is_valid = re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_valid else None


def to_double(text: str) -> float | None:
    text = text.strip(PADDING).replace(",", ".")
    number_pattern = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
    return float(text) if re.fullmatch(number_pattern, text) else None


def to_date(text: str) -> datetime.date | None:
    date_match = re.match(
        r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?![0-9])", text.strip(PADDING)
    )
    if not date_match:
        return None
    year, month, day = map(int, date_match.groups())
    year, month = divmod(year * 12 + month - 1, 12)
    # The calendar repeats every 400 years, so shift by whole cycles to handle years outside
    # the range of datetime.date.
    cycles, year = divmod(year - 2000, 400)
    ordinal = (
        datetime.date(2000 + year, month + 1, 1).toordinal()
        + cycles * 146_097
        + day
        - 1
    )
    in_range = 1 <= ordinal <= datetime.date.max.toordinal()
    return datetime.date.fromordinal(ordinal) if in_range else None
