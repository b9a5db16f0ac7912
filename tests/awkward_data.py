"""Generate a small edge-case dataset. All data is synthetic, including the malformed records."""

from __future__ import annotations

import datetime
import random
from pathlib import Path

from tests.support import write_table

VALUES_BY_KIND = {
    "type": ["X"] * 6 + [" X", "x", "Y", "", '"X"'],
    "long": [
        *(
            "1",
            "2",
            "3",
            "4",
            "5",
            "007",
            " +2\t",
            "-0",
            '"3"',
            "",
            "  ",
            "1.0",
            "N/A",
            "5\x7f",
        ),
        *("9223372036854775807", "-9223372036854775808", "9223372036854775808", "٣"),
    ],
    "double": [
        *("1,5", "1.50", "-0,0", "0", ",5"),
        *("NaN", "-NaN", "-Infinity", "1e999", "", "1 0", "-"),
    ],
    "date": [
        *(
            "2025-02-20",
            "2025-02-22",
            "2025-2-25",
            "2025-02-30",
            "2025-03-01 10:00",
            "2024-02-29",
        ),
        *(
            "0001-01-01",
            "0000-13-01",
            "9999-12-31",
            "9999-12-32",
            "1582-10-10",
            "",
            "01/02/2025",
        ),
    ],
    "string": [
        "a",
        "A",
        " a ",
        "é",
        "\U0001f33f",
        "￮",
        '"a;b"',
        '"say ""a"""',
        "",
        '""',
    ],
}

TABLE_FIELDS = {
    "MOVEMENTS": "LINE_TYPE type, MOVEMENT_ID long, ACCOUNT_ID long, I_UNIQ_KPI long,"
    " BOOKED_ON date, AMOUNT double, CURRENCY string, CHANNEL_CODE long, WORDING string",
    "ACCOUNTS": "LINE_TYPE type, ACCOUNT_ID long, I_UNIQ_KPI long, PRODUCT string,"
    " ACCOUNT_STATUS string, OPENED_ON date, BALANCE double",
    "CONTACTS": "CONTACT_ID long, ID_RP_PERS long, CONTACT_ON date, MEDIUM string, NOTE string,"
    " DURATION_MIN long",
    "CARDS": "LINE_TYPE type, CARD_ID long, ACCOUNT_ID long, I_UNIQ_KPI long, ISSUED_ON date,"
    " EXPIRES_ON date, SPEND_CAP string, Is_Active string, RENEWALS string, CHANGED_AT string",
    "LOANS": "LINE_TYPE type, LOAN_ID long, I_UNIQ_KPI long, ID_RP_EJ long, SIGNED_ON date,"
    " TERM_MONTHS long, LENT_AMOUNT double, YEARLY_RATE double",
    "HOLDER_LINKS": "I_UNIQ_KPI long, I_REGRP_KPI long, I_UNIQ_KPI_JURID_M long, ID_RP_GA long,"
    " ID_RP_PERS long, ID_RP_EJ long, ID_RP_PERS_LG long, ID_RP_DESK string",
    "webVisits": "visitId long, i_uniq_kpi string, visitDay date, page.code string,"
    " Stay_Seconds double",
    "007 a+b%20[1]": "AMOUNT double",
}

LANDING_TIMES = [
    datetime.datetime(2025, 3, 1, 4),
    datetime.datetime(2025, 3, 7, 6),
    datetime.datetime(2025, 3, 9, 2, 30),
    datetime.datetime(2025, 3, 12, 23, 59, 59),
    datetime.datetime(2025, 3, 14, 6),
]


def _build_sidecar_text(fields: list[list[str]]) -> str:
    type_specs = {"type": "String", "date": "Date|YYYY-MM-DD"}
    lines = [
        (
            f"{name}|Date|DD/MM/YYYY"
            if name == "EXPIRES_ON"
            else f"{name}|{type_specs.get(kind, kind)}"
        )
        for name, kind in fields
    ]
    return "# made up\r\n" + "\r\n".join(lines).replace("Stay_Seconds", "Stay Seconds")


def _generate_file_lines(
    rng: random.Random, fields: list[list[str]], delimiter: str
) -> list[str]:
    lines = []
    for _ in range(30):
        values = [rng.choice(VALUES_BY_KIND[kind]) for _, kind in fields]
        line = delimiter.join(values)
        open_quote_line = delimiter.join([*values[:-1], '"first'])
        header = delimiter.join(f" {name.lower()}" for name, _ in fields)
        anomalies = [
            [""],
            [" \t"],
            [line + delimiter],
            [line, line],
            [open_quote_line, "", 'second"'],
            [header],
        ]
        lines += rng.choice(anomalies) if rng.random() < 0.25 else [line]
    return lines


def _write_landing(rng: random.Random, data_dir: Path) -> None:
    sidecars = {
        "/landing/central/EMPTY/e.meta": "LINE_TYPE|string\nID_RP_EJ\nRATE|double",
        "/landing/coast/CARDS/z.meta": "CARD_ID|string\nline_type|string\nÉTAT|flag",
        "/landing/trial/LOANS/t.meta": "",
        "/landing/trial/CARDS/t.meta": "A|long\na|long\n|long\nB\nC|date\n  # indented",
        "/landing/aside/deeper/CARDS/c.meta": "A|long",
    }
    files = {
        "/landing/central/EMPTY/none.csv": [],
        "/elsewhere/central/CARDS/c.csv": ["X"],
    }
    for table, field_spec in TABLE_FIELDS.items():
        fields = [field.split() for field in field_spec.split(", ")]
        for source, delimiter in (("central", ";"), ("coast", ";"), ("outpost", "|")):
            table_dir = f"/landing/{source}/{table}"
            if source != "coast":
                sidecars[f"{table_dir}/{len(fields)}.meta"] = _build_sidecar_text(
                    fields
                )
            files[f"{table_dir}/day 1+.csv"] = lines = _generate_file_lines(
                rng, fields, delimiter
            )
            if source == "central":
                files[f"{table_dir}/again.csv"] = rng.choice([lines, lines[::-1]])
                files[f"{table_dir}/nearly.csv"] = [*lines[:-1], lines[-1] + " "]
                files[
                    f"{table_dir}/{rng.choice(['_a.csv', '.a.csv', 'a.CSV', 'acsv'])}"
                ] = lines
    files["/landing/trial/LOANS/t.csv"] = ["X"]
    sidecars["/landing/central/CLOSURES/c.meta"] = "LINE_TYPE|string\nACCOUNT_ID|long"

    file_ids = dict(zip(files, rng.sample(range(-500, 500), len(files))))
    write_table(data_dir, "sidecars", sidecars.items())
    write_table(
        data_dir,
        "landing_files",
        [(file_ids[p], p, rng.choice(LANDING_TIMES)) for p in files],
    )
    rows = [(9_999, 1, "of an unlisted file")]
    for path, lines in files.items():
        step = rng.choice([1, 1, 50_000])
        rows += [
            (file_ids[path], line_no * step, line)
            for line_no, line in enumerate(lines, start=1)
        ]
    rng.shuffle(rows)
    for part in range(2):
        write_table(data_dir, "landing_lines", rows[part::2])
    _write_control_figures(
        random.Random(len(rows)), data_dir, [*file_ids.values(), 9_999]
    )


def _write_control_figures(
    rng: random.Random, data_dir: Path, file_ids: list[int]
) -> None:
    measures = ["#lines", " #LINES", "AMOUNT", "amount\t", "BALANCE", "WORDING"]
    value_pools = (
        file_ids,
        [1, 2],
        measures,
        [*VALUES_BY_KIND["double"], None, "0", "0", "000"],
    )
    control_totals = [(row_id, *map(rng.choice, value_pools)) for row_id in range(400)]
    write_table(data_dir, "control_figures", control_totals)


def _write_registers(rng: random.Random, data_dir: Path) -> None:
    pools = {kind: [*values, None] for kind, values in VALUES_BY_KIND.items()}
    pools["id"] = [*map(str, range(6, 150)), "1", "02", "", None, "x"]
    pools["iso"] = ["2020", "2020-2", "2020-02-29", "2021-02-29", "0000"]
    pools["iso"] += [" 2020", "2020\n", "", None]
    pools["part"] = [
        "0",
        "1",
        "2",
        "+12",
        "029",
        "31",
        "2024",
        "10000",
        "4294967297",
        "-1",
        None,
    ]
    register_specs = {
        "raw_persons": "line_type type, i_uniq_kpi id, i_regrp_kpi long, id_rp_pers id,"
        " id_rp_pers_lg id, full_name string, born_on date, dependents long, income double,"
        " updated_on date, remark long, filler string",
        "raw_entities": "line_type type, i_uniq_kpi id, id_rp_ej id, i_uniq_kpi_jurid_m id,"
        " legal_name string, registered_on iso, closing_year part, closing_month part,"
        " closing_day part",
    }
    for (table_name, field_spec), row_count in zip(register_specs.items(), (90, 400)):
        columns = [column.split() for column in field_spec.split(", ")]
        records = [
            {
                "record_no": record_no,
                **{column: rng.choice(pools[kind]) for column, kind in columns},
            }
            for record_no in rng.sample(range(-100, 1000), row_count)
        ]
        write_table(data_dir, table_name, records)


def _write_lake(rng: random.Random, data_dir: Path) -> None:
    snapshot_dirs = ["2025-02-20", "2025-02-21", "2025-02-24", "2025-02-27"]
    snapshot_dirs += ["2025-02-30", "2025-3-1", "tmp"]
    paths = [
        f"/lake/ACCOUNTS/{name}/_SUCCESS" for name in [*snapshot_dirs, "2025-02-22"]
    ]
    paths += [
        "/lake/ACCOUNTS/2025-03-02/_SUCCESS.tmp",
        "/lake/ACCOUNTS/2025-03-02/x/_SUCCESS",
    ]
    paths += [
        "/lake/CARDS/2025-03-20/_SUCCESS",
        "/lake/LOANS/2025-03-01/a",
        "/lake/ODD/tmp/a",
    ]
    write_table(
        data_dir,
        "snapshot_files",
        [(path, rng.choice(LANDING_TIMES)) for path in paths],
    )
    accounts = [
        {
            "folder_name": rng.choice([*snapshot_dirs, "2025-03-02"]),
            "account_id": rng.choice([None, *range(2, 40)]),
            "product": rng.choice([None, None, None, "TERM"]),
            "account_status": rng.choice([None] * 5 + ["\U0001f33f", "￮"]),
            "balance": rng.choice([0.0, -0.0, 0.0, -0.0, float("nan")]),
        }
        for _ in range(400)
    ]
    write_table(data_dir, "account_snapshots", accounts)


def _write_reports(rng: random.Random, data_dir: Path) -> None:
    rows = [("/logs/latest/central/part-0", 1, "A;1;2;1;0.5")]
    for offset in rng.sample(range(45), 38):
        day = datetime.date(1969, 12, 10) + datetime.timedelta(days=offset)
        for part in range(2):
            lines = [
                "table name;parquet;csv;line in error;error rate",
                f"A;{rng.randrange(700, 1100)};{rng.choice([997, 1009, 0])};0;NaN",
                f"FADING;7;{max(0, 900 - 21 * offset)};;",
                f"{rng.choice(['RARE', 'torn;'])};999999999999999;999999999999999;0;0.0",
                "B;1;1000000000000000;0;0",
                "EMPTY;0;0;0;NaN",
            ]
            sampled = rng.sample(lines, 4)
            rows += [
                (f"/logs/{day}/central/part-{part}", *entry)
                for entry in enumerate(sampled, start=1)
            ]
    write_table(data_dir, "report_lines", rows)


def write_edge_case_data(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    for write in (_write_landing, _write_registers, _write_lake, _write_reports):
        write(rng, data_dir)
    timestamps = [
        *LANDING_TIMES,
        datetime.datetime(1969, 12, 31, 23, 59, 59, 999_999),
        None,
    ]
    write_table(data_dir, "events", [(1, timestamp) for timestamp in timestamps])
    return str(data_dir)
