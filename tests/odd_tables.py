"""A small archive of edge-case rows. All test data, including the corrupted text, is synthetic."""

import math
from datetime import date
from itertools import cycle
from pathlib import Path

import pyarrow.parquet as pq

from landfall.schema import ARRIVAL_FIELDS, MONTH_NAMES
from landfall.sources.raw_tables import SCHEMAS, table_path
from tests.helpers import make_arrow_table, make_message, make_record_rows

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
HEADER = "Año,Mes,Nacionalidad,Codigo Iso 3166,Femenino,Masculino,Indefinido,Total,Latitud - Longitud"


def _parse_edge_case_values(text: str) -> list[str | None]:
    """Return None and an empty string, followed by the pipe-delimited values in `text`."""
    return [None, "", *text.split("|")]


COUNTS = _parse_edge_case_values(
    " |,|n/d|-|-0|+7|-3|0|0045|12.7|1e3|0x10|1_000| 1,2 |\t5\r\n|\x0b5\x0c|\x005|5\x7f|1 2|５|"
    "5,000|5,001|50,000|50,001|2,147,483,647|2147483648|-2147483648|-2147483649|"
    + "9" * 50
)
YEARS = _parse_edge_case_values(
    "2,019|19|s/f| 2019|+2021|1899|1900|2100|2101|-5|2024|2020.0|99999999"
)
MONTHS = _parse_edge_case_values(
    "ENERO|febrero|Marzo |\tabril\n|Ene.|01|Diciembre|Setiembre"
)
CODES = _parse_edge_case_values("4|04|004|0004|999| 604|Perú|152")
NAMES = _parse_edge_case_values(
    " |PERÚ|Peru|Peru\N{COMBINING ACUTE ACCENT}| Perú |Pérou|Preú|Chile|Chila|China|Ab|x|"
    'Corea,  República de|Isla "la Vieja"|"|a\\b|a\\|two\nlines|cr\rlf\r\n|#hash|NULL|\x00|'
    f"{BOM}Perú|\N{GRINNING FACE}|\N{FULLWIDTH LATIN SMALL LETTER Z}|" + "long, " * 2000
)
COORDINATES = _parse_edge_case_values(
    "0,0|0.0,-0.0|0,1|-0.0,1|90,180|-90,-180|90.1,0|0,180.5| 1.5 , 2.5 |1.50,+2.5|(1.5, 2.5)|"
    "1.5|1,2,3|1.5,x|1.,.5|1e1,2E-1|1e999,0|NaN,1|Infinity,1|1d,2f|-0.1,4.999|,|1,"
)
JSON_TEXTS = [
    None,
    b"",
    b" ",
    b"junk",
    b"null",
    b"7",
    b'"text"',
    b"{}",
    b"[]",
    b'[{"Nacionalidad": "Chile", "Total": 1}]',
    b'{"Nacionalidad": "Chile", "Total": 1} trailing',
    b'{"Nacionalidad": "Chile", "Total": 1}}',
    b'{"Nacionalidad": "Chile", "Total": 1}]}',
    b'{"Nacionalidad": "Chile", "Total": 1},{"Total": 2}',
    b'{"Nacionalidad": "Chile", "Total": 1},"more": {}',
    b'{"Nacionalidad": "Chile", "Total": 1,}',
    b'{"Nacionalidad":"X","Total":5}],"x":[',
    b'{"Nacionalidad":"X","Total":5}],"end_of_text":true} junk',
    '{"Nacionalidad":"X\\u00ŁŁ","Total":5}',
    b'{"Nacionalidad":"X","Total":5,"Femenino":{"a":1,"a":2}}',
    b'{"Nacionalidad": "Chile", "Total": 1',
    b'{"Total": 1, "Nacionalidad": "Chi',
    b'{"Nacionalidad": "Chile", "Total": NaN}',
    b'{"Nacionalidad": "Chile", "Total": 01}',
    b'{"Total": 1, "Nacionalidad": "bad \\q escape"}',
    b"{'Nacionalidad': 'Chile', 'Total': 1}",
    b'\xef\xbb\xbf{"Nacionalidad": "Chile", "Total": 1}',
    b' \n{"Nacionalidad": "Chile", "Total": 60000}\r\n',
    b'{"A\xf1o": 2020, "Nacionalidad": "Per\xfa \xe1\x80", "Total": 3}',
    b'{"Nacionalidad": "Chile", "Total": 1, "Total": "x", "Mes": "a", "Mes": "b"}',
    b'{"Nacionalidad": "Chile", "Total": "x", "Total": 5, "Latitud": 1e-7, "Longitud": -0.5}',
    {
        "nacionalidad": "Chile",
        "total": 1,
        "Previo": {"Total": 9, "Nacionalidad": "Otra"},
    },
    {"Año": 2020.0, "Mes": 1, "Nacionalidad": True, "Codigo Iso 3166": 4, "Total": 2},
    {"Año": [2020], "Mes": {"a": [1]}, "Nacionalidad": "", "Total": 2, "Latitud": True},
    {
        "Año": " 2020 ",
        "Latitud": " 1.5 ",
        "Longitud": "NaN",
        "Femenino": "7",
        "Masculino": 7.0,
    },
]
JSON_TOTALS = [
    None,
    "7",
    7.0,
    True,
    [1],
    {"a": 1},
    -4,
    0,
    2**31 - 1,
    2**31,
    -(2**31),
    10**30,
]
DELIMITED_TEXTS = [
    None,
    b"",
    b"junk",
    b",,",
    b",,,,,,",
    b"2020;Enero;Chile;152;1;2;3",
    b"2020,Enero,Chile",
    b"2020,Enero,Chile,152,1,2,3\r",
    b" 2020 , Enero , Chile , 152 , 1 , 2.5 , x ,extra,more",
    b'2020,Abril,"Corea, Rep\xfablica de",410,30,90,120',
    "Año,Mes,Nacionalidad,Codigo_Iso,Femenino,Masculino,Total",
]


def arrivals() -> list[tuple]:
    values_by_column = {
        "anio": YEARS,
        "mes": MONTHS,
        "codigo_iso": CODES,
        "femenino": COUNTS,
        "masculino": COUNTS,
        "indefinido": COUNTS,
        "total": COUNTS * 2,
        "latitud_longitud": COORDINATES,
    }
    overrides = [
        {column: value}
        for column, values in values_by_column.items()
        for value in values
    ]
    overrides += [dict.fromkeys(ARRIVAL_FIELDS, blank) for blank in (None, "", " ")]
    overrides += [
        {
            "nacionalidad": name,
            "codigo_iso": code,
            "total": total,
            "latitud_longitud": lat_lon,
        }
        for name, code, total, lat_lon in zip(
            NAMES * 3, cycle(CODES), cycle(COUNTS), cycle(COORDINATES)
        )
    ]
    monthly_series = {
        "Chile": lambda n: 100 + n * n,
        "China": lambda n: 7,
        "Ab": lambda n: n % 5,
    }
    overrides += [
        {
            "nacionalidad": name,
            "codigo_iso": name,
            "anio": str(2022 + n // 12),
            "mes": MONTH_NAMES[n % 12],
            "total": str(total_fn(n)),
        }
        for name, total_fn in monthly_series.items()
        for n in range(30)
        if n not in (11, 12, 10 + len(name))
    ]
    overrides += [
        {"nacionalidad": f"link {n // 2}", "codigo_iso": f"c{(n + 1) // 2}"}
        for n in range(24)
    ]
    dominant_name_by_year = {
        "2015": "Zaire",
        "2016": "ZAIRE",
        "2018": "Congo",
        "2019": "Congo",
    }
    year_name_pairs = [*dominant_name_by_year.items(), ("2019", "Zaire")] * 3 + [
        ("2017", "Kongo")
    ]
    overrides += [
        {"anio": year, "nacionalidad": name, "codigo_iso": "18"}
        for year, name in year_name_pairs
    ]
    overrides += [{"latitud_longitud": "-75.02,-9.19"}]
    return make_record_rows(overrides)[::-1]


def csv_lines() -> list[tuple]:
    valid_line = '2020,Enero,Perú,604,4,6,,"1,010","-9.19,-75.02"'
    escaped_line = '2031,Mayo,"Isla ""la Vieja""",4,1,1,"",2,'
    bad_lines = [
        "",
        " ",
        '"',
        "2020,Enero",
        valid_line + ",extra",
        valid_line + "\r",
        valid_line[:-1],
        ",,,,,,,,",
    ]
    bad_lines += ['2020,sin "dato,Perú,604,4,6,,10,', '2020,"Enero" ,Perú,604,4,6,,10,']
    bad_lines += [
        "2020,Enero,Perú,604,4,6,,n/d,",
        "2020,Enero,Pe\rrú,604,4,6,,-5,",
        BOM + HEADER,
    ]
    lines_by_file_id = {
        -1: [
            HEADER,
            valid_line,
            escaped_line,
            valid_line,
            *bad_lines,
            '2020,Enero,"' + '""x,' * 5000 + '",604,4,6,,1,',
        ],
        2: [
            BOM + HEADER.replace("Codigo", "Código"),
            valid_line,
            escaped_line,
            escaped_line,
        ],
        3: [
            "Total,Codigo_Iso,Nacionalidad,Año,Total,Codigo Iso 3166",
            "5,1,Chile,2022,6,2",
        ],
        4: [HEADER, escaped_line, "", valid_line, escaped_line],
        5: [HEADER, valid_line, valid_line, escaped_line],
        6: [HEADER],
        7: [HEADER, ""],
        8: ["", valid_line, "x"],
        9: ['Año,"Mes', valid_line],
        10: ["Año,Nacionalidad, Total", "2020,Chile,5"],
        11: [
            '"a",b,,d,e,f,g',
            '1, 2 ,3000000000,1e5,"1,234", ,',
            f"-1,+2,1,{'9' * 30},2,3",
        ],
        12: [BOM, "x"],
        13: ['""', '""', "1"],
    }
    return [
        (file_id, 10 * line_index - 25, line)
        for file_id, lines in lines_by_file_id.items()
        for line_index, line in enumerate(lines)
    ][::-1]


def json_messages() -> list[tuple]:
    base_payload = {"Año": "2020", "Mes": "Enero", "Nacionalidad": "Chile", "Total": 3}
    payloads = JSON_TEXTS + [{**base_payload, "Total": total} for total in JSON_TOTALS]
    payloads += [
        {
            **base_payload,
            "Año": year,
            "Nacionalidad": name,
            "Codigo Iso 3166": code,
            "Total": 25_000,
        }
        for name, year, code in zip(NAMES * 3, cycle([*YEARS, 2020]), cycle(CODES))
    ]
    valid_payload = {
        **base_payload,
        "Nacionalidad": "Perú",
        "Femenino": 4,
        "Masculino": 6,
        "Total": 10,
    }
    payloads += [
        {**valid_payload, "Año": year}
        for year in ("2020", 2020, 2020, 2020.0, "", None, -5)
    ]
    return _make_captured_messages(payloads, base_payload)


def text_messages() -> list[tuple]:
    payloads = DELIMITED_TEXTS + [
        f"2020,Enero,{name},152,1,2,25000" for name in NAMES * 3
    ]
    return _make_captured_messages(payloads, "2020,Enero,Chile,152,1,2,+3")


def _make_captured_messages(payloads: list, base_payload: dict | str) -> list[tuple]:
    """Build out-of-order messages with gaps, redeliveries and timestamps around each boundary."""
    microsecond = 1 / 60_000_000
    messages = [
        make_message(3 * n - 70, payload, minutes=n * 37 % 900, shard=n % 3)
        for n, payload in enumerate(payloads)
    ]
    minute_offsets = [
        0,
        0,
        10,
        10 + microsecond,
        0,
        40 + microsecond,
        50,
        60,
        60 - microsecond,
        90 + microsecond,
        1439,
        1441,
        -3e7,
    ]
    messages += [
        make_message(n << 33, base_payload, minutes, shard=9)
        for n, minutes in enumerate(minute_offsets)
    ]
    return messages[::2] + messages[::5] + messages[1::2]


def rate_periods() -> list[tuple]:
    period = date(2020, 1, 30), date(2020, 2, 2)
    rates = [
        None,
        0.0,
        -1.0,
        5000.0,
        5000.5,
        5000.5,
        1e-7,
        1e10,
        math.nan,
        math.inf,
        -math.inf,
    ]
    return [(rate, *period) for rate in rates] + [
        (None, None, None),
        (5000.5, None, date(2020, 1, 1)),
        (6000.0, date(2020, 1, 1), None),
        (6000.0, date(2020, 1, 9), date(2020, 1, 2)),
        (4000.0, date(2022, 12, 31), date(9999, 12, 31)),
        (3000.0, date(1800, 1, 1), date(1900, 1, 1)),
    ]


def country_codes() -> list[tuple]:
    return [
        ("604", "Perú", "América"),
        ("152", "Chile", "América"),
        ("153", "Chile", None),
        ("004", "Ab", None),
        ("000", "China", "Asia"),
        ("410", "Corea, República de", "Asia"),
    ]


def filing_receipts() -> list[tuple]:
    receipt_dates = [
        date(2020, 2, 1),
        None,
        date(2020, 1, 31),
        date(1970, 1, 1),
        date(2023, 12, 31),
    ]
    return list(zip([*range(-2, 300), *range(0, 300, 3), 7, 7], cycle(receipt_dates)))


def write_archive(output_dir: Path, *, empty: bool = False) -> str:
    """Write all seven tables as Parquet (schema only if `empty`) and return the directory path."""
    feed_builders = (csv_lines, json_messages, text_messages)
    for build_rows in (
        arrivals,
        filing_receipts,
        *feed_builders,
        rate_periods,
        country_codes,
    ):
        table = make_arrow_table(
            [] if empty else build_rows(), SCHEMAS[build_rows.__name__]
        )
        pq.write_table(table, table_path(output_dir, build_rows.__name__))
    return str(output_dir)
