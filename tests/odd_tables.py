"""Generate small tables of edge-case rows. All data, including the corrupted text, is synthetic.

Values are sampled from short lists, so ties, duplicates and boundary values are common.
"""

from datetime import datetime, timedelta, timezone
from decimal import Decimal
from random import Random

from breachbook.ingest.export import CSV_HEADER
from breachbook.schema import INCIDENT_FIELDS, LABEL_FIELDS
from tests.samples import make_line_rows, update

_TYPICAL_LABELS = {
    "country": ["Brazil", "Brazil", "Upper Vale", "Orn"],
    "attack_type": ["Lure", "Flood", "Web:Script", "Worm|Dropper"],
    "target_industry": ["Lending", "R&D Labs"],
    "attack_source": ["Insider", "Foreign Country Unit", "Brazil"],
    "vulnerability_type": ["Zero-day", "Old Library", "Open-Port"],
    "defense_mechanism": ["Gateway v2.1", "100% Isolation", "Filter"],
}
_EDGE_CASE_LABELS = [
    None,
    None,
    "",
    " ",
    "brazil",
    " Brazil\t",
    "Brazil\N{NO-BREAK SPACE}",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "CAFE\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH TILDE}",
    "\N{FIRE}",
    "#1 %s {0} \\",
    '"Quoted" name',
    "nul\x00a",
    "nul\x00b",
    "Upper",
    "Upper (Old)",
    "pasted " * 40,
]
_UNEXPORTABLE_LABELS = ["Vale, Inner", "two\nlines", "carriage\rreturn"]
_TYPICAL_NUMBERS = {
    "year": [2016, 2017, 2019, 2024, 2025],
    "financial_loss": [
        Decimal(text) for text in ("0.00", "0.05", "1.00", "1.00", "2.50", "40.13")
    ],
    "affected_users": [0, 10, 10, 2500],
    "resolution_hours": [1, 2, 24, 24, 48],
}
_EDGE_CASE_NUMBERS = {
    "year": [None, None, 21, -5, 2**31 - 1, -(2**31)],
    "financial_loss": [
        None,
        None,
        Decimal("-0.50"),
        Decimal("-99.99"),
        Decimal("99999999999999.99"),
    ],
    "affected_users": [None, -1, 2**31 - 1],
    "resolution_hours": [None, None, 0, -1, 5_000_000, 2**31 - 1, -(2**31)],
}
_EDGE_CASE_CELLS = [
    *["", " ", " 7", "7\t"],
    *"+7 007 -0 7. .5 7.005 -7.005 1.25E1 5e-1".split(),
    *"1e15 2147483648 NaN Infinity 7d 0x10 1_000 n/a".split(),
    *['"7"', '" 7 "', '"a,b"', '"a""b"', '"open', '"a"b'],
    "\N{ARABIC-INDIC DIGIT SEVEN}",
    "7\N{NO-BREAK SPACE}",
]
_EDGE_CASE_LINES = [
    "",
    " \t",
    ",,,,,,,,,,,",
    "Brazil",
    "Orn,2016,Lure",
    "Orn,2016,Lure,Lending",
    "Orn,x,Lure,Lending,1,1",
    "Orn;2016;Lure;Lending;1;1;Insider;Zero-day;Filter;1",
    "country,year, Attack Type ,industry",
    CSV_HEADER,
    CSV_HEADER.lower(),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    files, lines = _generate_deliveries(rng)
    tables = {
        "incident_files": files,
        "incident_lines": lines,
        "incidents": _generate_incidents(rng),
        "incident_updates": _generate_updates(rng),
        "watch_tokens": [
            {"watchlist": watchlist, "token": token}
            for watchlist in ("board", "board", "", None)
            for token in (
                "Brazil",
                "Lure",
                "Lur.*",
                " ",
                "",
                None,
                "\N{FIRE}",
                "nowhere",
            )
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_fields(rng: Random, edge_case_labels: list) -> dict:
    def sample_value(typical: list, edge_cases: list) -> object:
        return rng.choice(edge_cases if rng.random() < 0.15 else typical)

    labels = {
        name: sample_value(_TYPICAL_LABELS[name], edge_case_labels)
        for name in LABEL_FIELDS
    }
    return labels | {
        name: sample_value(typical, _EDGE_CASE_NUMBERS[name])
        for name, typical in _TYPICAL_NUMBERS.items()
    }


def _generate_incidents(rng: Random) -> list[dict]:
    cutoff = datetime(2025, 7, 1, tzinfo=timezone.utc)
    records = [
        _generate_fields(rng, _EDGE_CASE_LABELS + _UNEXPORTABLE_LABELS)
        for _ in range(600)
    ]
    records += rng.choices(records[:30], k=60) + [dict.fromkeys(INCIDENT_FIELDS)] * 2
    rows = []
    for index, record in enumerate(records):
        timestamps = [
            None,
            cutoff - timedelta(days=400),
            cutoff - timedelta(microseconds=1),
        ]
        timestamps += [cutoff] if record["year"] in (21, 2019, 2025) else []
        rows.append(
            {"incident_id": index - 3, **record, "reported_at": rng.choice(timestamps)}
        )
    return rows


def _generate_csv_line(rng: Random, corruption_rate: float) -> str:
    if rng.random() < corruption_rate / 3:
        return rng.choice(_EDGE_CASE_LINES)
    fields = _generate_fields(rng, _EDGE_CASE_LABELS)
    null_defaults = {
        name: "" if name in LABEL_FIELDS else "1" for name in INCIDENT_FIELDS
    }
    cells = [
        null_defaults[name] if fields[name] is None else str(fields[name])
        for name in INCIDENT_FIELDS
    ]
    if rng.random() < corruption_rate:
        cells[rng.choice([0, 1, 2, 4, 4, 5, 9, 9])] = rng.choice(_EDGE_CASE_CELLS)
    return ",".join(cells) + rng.choice(["", "", "", ",,", ",Brazil,extra"])


def _generate_deliveries(rng: Random) -> tuple[list[dict], list[dict]]:
    headers = [[CSV_HEADER], [CSV_HEADER], ["\N{BYTE ORDER MARK}" + CSV_HEADER], []]
    contents = [
        rng.choice(headers)
        + [_generate_csv_line(rng, corruption_rate) for _ in range(num_lines)]
        for num_lines, corruption_rate in [
            (500, 0.6),
            (40, 0.5),
            (40, 0.5),
            (30, 0),
            (5, 0),
            (3, 0),
            (1, 0),
        ]
    ]
    small_file = contents[4]
    contents += [
        small_file,
        small_file,
        small_file[::-1],
        small_file + small_file[-1:] * 2,
        contents[1],
        [CSV_HEADER],
        [],
        [],
    ]

    new_year = datetime(2024, 1, 1, tzinfo=timezone.utc)
    timestamps = [
        new_year - timedelta(seconds=1),
        new_year,
        new_year,
        new_year + timedelta(days=500),
    ]
    files = []
    lines = make_line_rows(small_file + ["unlisted"], file_id=999) + make_line_rows(
        small_file, file_id=998
    )
    for file_id, content in enumerate(contents):
        path = f"drop/{rng.randrange(8)}.csv"
        files.append(
            {
                "file_id": file_id,
                "file_path": path,
                "received_at": rng.choice(timestamps),
            }
        )
        lines += make_line_rows(
            content, file_id, rng.choice(["\n", "\r\n"]), f"feed-{file_id % 3}"
        )
    return files, lines


def _generate_updates(rng: Random) -> list[dict]:
    rows = []
    for update_id in range(700):
        incident_id = 5 if rng.random() < 0.3 else rng.randrange(560, 800)
        change_type = rng.choice(
            ["open", "open", "open", "revise", "revise", "retract", "Retract"]
        )
        offset_minutes = rng.choice([0, 48 * 60, 96 * 60]) + 30 * rng.randrange(40)
        offset_minutes += rng.choice([0, 0, 0, 0.001])
        fields = (
            {} if change_type == "retract" else _generate_fields(rng, _EDGE_CASE_LABELS)
        )
        if rng.random() < 0.6:
            fields["resolution_hours"] = None
        delay_hours = rng.choice([0, 0, 0, 0, -1, 30, 72, 72.001])
        rows.append(
            update(
                update_id,
                incident_id,
                change_type,
                offset_minutes,
                delay_hours,
                **fields,
            )
        )
    return rows + rng.choices(rows, k=100)
