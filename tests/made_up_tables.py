"""Synthetic source tables for tests. All names, values and malformed files are fictitious."""

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BIG = pa.int64()
INT = pa.int32()
REAL = pa.float64()
TEXT = pa.string()
TIME = pa.timestamp("us")
_DISTRICT_FIELDS = {"district_id": BIG, "district": TEXT, "bezirk": TEXT}
SCHEMAS = {
    "debt_reports": {
        "report_id": BIG,
        "date_text": TEXT,
        **_DISTRICT_FIELDS,
        "requisitions_de_poursuite": BIG,
        "requisitions_de_continuer_la_poursuite": BIG,
        "requisitions_de_vente": BIG,
        "actes_de_defaut_de_biens": BIG,
        "remarque": TEXT,
        "received_at": TIME,
    },
    "vacancy_counts": {
        "record_id": BIG,
        "annee": TEXT,
        **_DISTRICT_FIELDS,
        "commune_id_hist": BIG,
        "commune_id": BIG,
        "commune": TEXT,
        "parc_de_logements": BIG,
        "nombre_de_logements_vacants": BIG,
        "taux_de_logements_vacants": REAL,
        "received_at": TIME,
    },
    "source_files": {
        "file_id": BIG,
        "file_name": TEXT,
        "kind": TEXT,
        "received_at": TIME,
        "file_text": TEXT,
    },
    "panel_files": {"file_id": BIG, "file_name": TEXT, "file_text": TEXT},
    "forecast_requests": {
        "request_id": BIG,
        "district_id": BIG,
        "start_year": INT,
        "end_year": INT,
        "freq": TEXT,
    },
    "forecast_runs": {
        "run_id": BIG,
        "model_type": TEXT,
        "start_year": INT,
        "issued_at": TIME,
    },
    "issued_forecasts": {
        "run_id": BIG,
        "district_id": BIG,
        "forecast_date": pa.date32(),
        "prediction": REAL,
    },
    "training_logs": {
        "run_id": BIG,
        "step_no": INT,
        "train_mae": REAL,
        "val_mae": REAL,
    },
    "orders": {"o_orderkey": BIG, "o_custkey": BIG, "o_orderdate": TIME},
}

BOM = "\N{BYTE ORDER MARK}"
MONTHLY_HEADER = (
    "Date;District_ID;District;Bezirk;Réquisitions de poursuite;Réquisitions de continuer la poursuite;"
    "Réquisitions de vente;Actes de défaut de biens"
)
VACANCY_HEADER = (
    "Année;District_ID;District;Bezirk;Commune_ID hist.;Commune_ID;Commune;Parc de logements au 31 décembre;"
    "Nombre de logements vacants;Taux de logements vacants en %"
)

PLACE_NAMES = [
    None,
    "",
    " Aval ",
    "AVAL",
    "Aval",
    "Prévert",
    "Pre\N{COMBINING ACUTE ACCENT}vert",
    'Mont, "Haut"; bas',
]
REMARKS = [
    None,
    "",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "back\\",
    '\\"',
    "#1",
    BOM + "x",
    '""',
    "null",
    " ",
    "é" * 30_000,
]
INVALID_DATES = [
    *(
        None,
        "",
        "x",
        "0000-01-01",
        "2020-02-30",
        "2020-13-01",
        "2020-1-01",
        " 2020-01-01 ",
        "2020-01-01\n",
    ),
    *(
        "2020-01-1T",
        "+2020-01-01",
        "01.02.2020",
        "31.02.2020",
        "2020/02/29",
        "2020-03",
        "\t2020-03",
        "２０２０-01-01",
    ),
    *(
        "2020-01-01 23:59:59",
        "2020-01-01 24:00:00",
        "2020-01-01 00:00:60",
        "1900-02-29",
    ),
]
INVALID_YEARS = [
    None,
    "",
    "0999",
    "1999/00",
    "n.d.",
    " 2015",
    "2015.00",
    "2015\n",
    "20150",
]
EDGE_CASE_FLOATS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -2.5]


def write(tables: dict[str, list[tuple]], data_dir: Path) -> str:
    """Write every source table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def months(first_year: int, count: int, first_month: int = 1) -> list[dt.date]:
    return [
        dt.date(first_year + i // 12, i % 12 + 1, 1)
        for i in range(first_month - 1, first_month - 1 + count)
    ]


def make_report_row(
    report_id: int, date, district_id, y, received_year: int = 2000
) -> tuple:
    """Build a `debt_reports` row, populating only the fields the panel needs."""
    return (
        report_id,
        str(date),
        district_id,
        None,
        None,
        None,
        None,
        y,
        None,
        None,
        dt.datetime(received_year, 1, 1),
    )


def make_vacancy_row(
    record_id: int,
    year,
    district_id,
    commune_id,
    stock,
    vacant,
    received_year: int = 2000,
) -> tuple:
    """Build a `vacancy_counts` row, populating only the fields needed for vacancy rates."""
    received_at = dt.datetime(received_year, 1, 1)
    return (
        record_id,
        str(year),
        district_id,
        None,
        None,
        None,
        commune_id,
        None,
        stock,
        vacant,
        None,
        received_at,
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    issued_at = dt.datetime(2020, 1, 25)
    runs = [
        (1, "forest", 2015),
        (2, "boosted", 2020),
        (3, "arima", 2020),
        (4, "naive", 2020),
        (5, "boosted", 2021),
    ]
    requests = [
        (
            rng.choice([None, 99, *range(1, 10)]),
            *rng.choice(_REQUESTED_YEARS),
            rng.choice(_FREQUENCIES),
        )
        for _ in range(150)
    ]
    logs = [
        (run, step, rng.choice([1.5, *EDGE_CASE_FLOATS]), rng.choice(EDGE_CASE_FLOATS))
        for run in (2, 5, 9)
        for step in range(6)
    ]
    order_dates = [
        None,
        *[
            dt.datetime.combine(month, dt.time(23, 59))
            for month in months(1997, 45, first_month=10)
        ],
    ]
    return {
        "debt_reports": _add_duplicates(_generate_reports(rng), rng),
        "vacancy_counts": _add_duplicates(_generate_vacancy_counts(rng), rng),
        "source_files": [
            (i - 3, "f.csv", kind, _generate_arrival_time(rng), text)
            for i, (kind, text) in enumerate(_generate_exports(rng))
        ],
        "panel_files": [
            (i, "p.csv", text) for i, text in enumerate(_generate_panel_csvs(rng))
        ],
        "forecast_requests": _add_duplicates(
            [(i, *request) for i, request in enumerate(requests)], rng
        ),
        "forecast_runs": [(*run, issued_at) for run in runs]
        + [(6, "arima", 2021, dt.datetime(2019, 1, 1))],
        "issued_forecasts": _add_duplicates(_forecasts(rng), rng),
        "training_logs": _add_duplicates(logs, rng),
        "orders": [
            (i, rng.choice([None, 1, 2, 3, i]), rng.choice(order_dates))
            for i in range(120)
        ],
    }


_REQUESTED_YEARS = [
    (None, None),
    (2025, 2025),
    (2026, 2025),
    (None, 2024),
    (1677, 1679),
    (1678, 1678),
    (2261, 2262),
]
_FREQUENCIES = [None, "MS", "QS", "YS", "ms", "W"]


def _add_duplicates(rows: list[tuple], rng: random.Random) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 9
    return rng.sample(rows, len(rows))


def _generate_arrival_time(rng: random.Random) -> dt.datetime:
    """Return a random arrival time, independent of record IDs. Some fall one microsecond before a year boundary."""
    return dt.datetime(rng.choice([2010, 2016, 2021, 2024, 2025]), 1, 1) - dt.timedelta(
        microseconds=rng.randrange(2)
    )


def _generate_reports(rng: random.Random) -> list[tuple]:
    def random_count() -> int | None:
        return rng.choice([None, 0, -3, 400, *range(10, 40)])

    series = {
        1: (months(2012, 130, first_month=10), random_count),
        2: (rng.sample(months(2013, 110), 80), random_count),
        3: (months(2013, 100), lambda: 7),
        4: (months(2014, 40), lambda: 0),
        5: (months(2019, 40), random_count),
        6: (months(2015, 7, first_month=8), lambda: rng.randrange(9)),
        7: (months(2020, 1), lambda: 5),
        8: (months(2016, 8), lambda: None),
        9: (months(1582, 14), lambda: 10**12 + rng.randrange(10**11)),
        None: (months(2015, 20), random_count),
    }
    row_specs = [
        (day.isoformat(), district, value_fn)
        for district, (days, value_fn) in series.items()
        for day in days
    ]
    row_specs += [
        (date_text[:8] + "10", district, value_fn)
        for date_text, district, value_fn in rng.choices(row_specs, k=90)
    ]
    row_specs += [(date_text, 1, random_count) for date_text in INVALID_DATES] + [
        ("0001-01-01", None, random_count),
        ("0999-12-31", -1, random_count),
    ]
    rng.shuffle(row_specs)
    return [
        (
            i,
            date_text,
            district,
            *rng.choices(PLACE_NAMES, k=2),
            random_count(),
            3,
            value_fn(),
            random_count(),
            rng.choice(REMARKS),
            _generate_arrival_time(rng),
        )
        for i, (date_text, district, value_fn) in enumerate(row_specs)
    ]


def _generate_vacancy_counts(rng: random.Random) -> list[tuple]:
    years = [
        *INVALID_YEARS,
        *[
            f"{year}{suffix}"
            for year in (1582, *range(2011, 2023))
            for suffix in ("", "", ".0")
        ],
    ]
    return [
        (
            *(
                i,
                rng.choice(years),
                rng.choice([None, 1, 1, 1, 2, 3, 5, 9, 77]),
                *rng.choices(PLACE_NAMES, k=2),
            ),
            *(None, rng.choice([None, 1, 2, 3]), rng.choice(PLACE_NAMES)),
            *(
                rng.choice([None, 0, -70, 200, 333, 1000]),
                rng.choice([None, 0, -1, 3, 15, 2000]),
            ),
            *(rng.choice([1.25, *EDGE_CASE_FLOATS]), _generate_arrival_time(rng)),
        )
        for i in range(260)
    ]


def _forecasts(rng: random.Random) -> list[tuple]:
    start_years = {1: 2015, 2: 2020, 3: 2020, 4: 2020, 5: 2021, 6: 2021, 9: 2018}
    rows = []
    for run, year in start_years.items():
        for district in (1, 2, 3, 4, 5, 6, 7, 99):
            for day in [
                *months(year, 24),
                dt.date(year + 3, 1, 1),
                dt.date(year, 2, 15),
            ]:
                # All models predict the same value for districts 3 and 4 to produce ties.
                prediction = (
                    7.0
                    if district in (3, 4)
                    else rng.choice(
                        [*EDGE_CASE_FLOATS, *[n / 4 for n in range(40, 60)]]
                    )
                )
                rows.append((run, district, day, prediction))
    zero_forecasts = [(10, 1, dt.date(year, 1, 1), 0.0) for year in (2020, 2021)]
    return [*rows, *zero_forecasts, (11, 1, dt.date(2020, 1, 1), 1.0)]


def _generate_malformed_lines(rng: random.Random, n_fields: int, separator: str) -> str:
    """Generate CSV lines of about `n_fields` fields, with edge-case values, invalid quoting and mixed line endings."""
    valid_values = [
        "2019-05-01",
        "2016-01-31",
        "2019",
        "2016.0",
        "1",
        "1",
        "2",
        "-7",
        "0.5",
        '"3"',
        "",
        '""',
    ]
    edge_cases = [
        f'"a{separator}b"',
        '"say ""hi"""',
        '""""',
        " 4",
        "1'204",
        "1.",
        "9" * 18,
        "9" * 19,
        "x\ry",
        "é",
        "+1",
    ]
    lines = []
    for _ in range(40):
        fields = rng.choices(
            valid_values * 3 + edge_cases, k=n_fields + rng.choice([0] * 12 + [-1, 1])
        )
        if rng.random() < 0.15:
            fields[rng.randrange(len(fields))] = rng.choice(
                ['"', 'a"b', '"a"b', ' "a"', '"a""']
            )
        lines.append(
            rng.choice([separator.join(fields)] * 9 + ["", " "])
            + rng.choice(["\n", "\r\n"])
        )
    return "".join(lines)


def _generate_exports(rng: random.Random) -> list[tuple[str, str]]:
    files = []
    for kind, header in (("monthly", MONTHLY_HEADER), ("vacancy", VACANCY_HEADER)):
        columns = header.split(";")
        first_value = "2019-05-01" if kind == "monthly" else "2019"
        line = ";".join([first_value, *"1" * (len(columns) - 1)])
        headers = [
            header,
            BOM + header.upper(),
            ";".join(f'"\t{name}\N{NO-BREAK SPACE}"' for name in reversed(columns)),
            f"Extra  one;{header};;{columns[1]}",
            ";".join(columns[1:-1]),
            header.encode().decode("latin-1"),
            '"' + header,
            BOM + BOM + header,
        ]
        texts = [
            f"{h}\n{_generate_malformed_lines(rng, h.count(';') + 1, ';')}"
            for h in headers
        ]
        texts += [
            header,
            header + "\r",
            f"\n{header}\n{line}",
            f"{header}\r\n{line}",
            f"{BOM}{header}\n{line}\r",
        ]
        texts += [f"{header}\n{line}\n{line}\n{header}\n{BOM}{line}\n{line}\r\r\n"] * 3
        files += [(kind, text) for text in [*texts, "", BOM, BOM + "\r\n"]]
    return [*files, ("Monthly", files[0][1]), ("other", "")]


def _generate_panel_csvs(rng: random.Random) -> list[str]:
    headers = [
        "date,district_id,requisitions_de_vente,x_lag_3",
        BOM
        + 'Date,"date_poursuites",district_id,RÃ©quisitions de vente,réquisitions_de_vente,village,LAG,split',
        "date,date,district_id,requisitions_de_vente,split,split,month_sin,month_sin",
        "date,district_id,requisitions_de_vente",
        "date, district_id,requisitions_de_vente,rolling",
        "DATE,district_id,requisitions_de_vente,year_trend",
        "date,district_id,ventes,taux_de_logements_vacants_en_%",
        'date,district_id,requisitions_de_vente,"lag',
    ]
    return [
        f"{header}\r\n{_generate_malformed_lines(rng, header.count(',') + 1, ',')}"
        for header in headers
    ] + ["", BOM]
