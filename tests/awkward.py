"""Small edge-case tables with many ties, duplicates, overlaps and invalid values.

All names and malformed strings are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.building import (
    DAY,
    NAN,
    make_landed_file,
    make_reading,
    make_record,
    make_response,
    write_tables,
)
from trackside.schemas import CAUSE_PERCENTAGE_COLUMNS, MEASURES
from trackside.sources.deliveries import PUNCTUALITY_TABLE

STATION_ROWS = [
    ("Val-d'Écume", "45.0, 1.0", "1033.0"),
    ("VAL D ECUME", "45,1", " 01033"),
    ("Val-d'Écume", "45.0, 1.0", "1033.0"),
    ("Deux-Rives", "45.5,1.5", "30189"),
    ("Deux Rives", "45.6,1.5", "2A004"),
    ("Jumelle", "46.0,2.0,350", "30189"),
    ("Jumelle", "46.001,2.0", "30189"),
    ("Les Conﬁns", "0, 0", "75112"),
    ("NA", "-0.0, 0.0", "75112"),
    ("?", "45.0,1.0", "nan"),
    ("Sans Position", "inconnue", "30189"),
    ("Hors Code", "47.0,3.0", "99999"),
    ("Bout du Monde", "10.0, 179.99", "88001"),
    ("Pôle", "89.9, 10", "77001"),
    ("Très Loin", "6.2e6, 456702", "13001"),
    ("12", "45.0,1.0", "30189"),
    ("Ailleurs", "45.0,1.0", "30189"),
    (None, None, None),
]

COMMUNE_ROWS = [
    ("01033", None, None, None),
    ("1033", "1", "84.0", None),
    ("75112", "75", "99", None),
    ("30189", "30", "76", None),
    ("30189", "34", "76", None),
    ("2A004", "2A", None, "30189"),
    ("13001", "13", "93", None),
    ("77001", "77", "11", None),
    (None, "13", "93", None),
    ("88001", None, None, "88002"),
    ("88002", "nan", None, "88003.0"),
    ("88003", None, None, "88002"),
    ("88004", None, None, "88004"),
    ("88005", None, None, "12345"),
    ("88006", None, None, "88005"),
    ("88007", None, None, None),
    *((str(60_000 + step), None, None, str(60_001 + step)) for step in range(20)),
    ("60020", None, None, "1033"),
]

DEPARTMENT_ROWS = [
    ("1", "Premier", "84", "Est"),
    ("01", "Doublon", "99", "Ouest"),
    ("75.0", "Capitale", "11", "Centre"),
    ("30", "Garrigue", "7", "Sud"),
    ("2A", "Île", "94", "NA"),
    ("77", None, "11", "Centre"),
    (None, "Vide", "0", None),
]

ALIASES = [("ECUME", "Val-d'Écume"), ("PERDUE", "Nulle Part"), ("7", "Jumelle")]

LABELS = [
    *["VAL D ECUME", "ECUME", "DEUX RIVES", "JUMELLE"] * 4,
    *[
        "val d'écume ",
        "LES CONFINS",
        "NA",
        "",
        "---",
        "SANS POSITION",
        "HORS CODE",
        "PERDUE",
    ],
    *[
        "DEUX RIVE",
        "JUMELLES",
        "AILLEURS",
        "Ailleurs",
        "12",
        "7",
        "½",
        "1.5",
        'Le "Quai", 2',
        None,
    ],
]

PERIODS = [f"{year}-{month:02d}" for year in (2023, 2024) for month in range(1, 13)][
    1:18
]
EDGE_CASE_PERIODS = [
    "2023-01-15",
    "2024-02-29",
    "2023-02-30",
    "2023-13",
    " 2023-05",
    "2023-5",
    "",
    None,
]

COMMENT_VALUES = [
    None,
    "",
    "NA",
    " padded ",
    'a "quote", a\\ and\na break',
    "#1\r\n2\r3\\",
    "é;ß",
    "007",
]

BOM = "\N{BYTE ORDER MARK}"
HEADER = "Date;Gare de départ;Trains prévus;Commentaire"
DEPARTMENT_HEADER = "code_departement,nom_departement,code_region,nom_region"
FILES = [
    (
        PUNCTUALITY_TABLE,
        f'{HEADER}\n2023-12;ECUME;3.0;"a;b\n""c"""\n\n2024-01;JUMELLE;12,5;NA\n',
    ),
    (
        PUNCTUALITY_TABLE,
        f"{BOM}\r\n{HEADER}\r\n2024-02;DEUX RIVES\r\n1;2;3;4;5\r\n \r\n",
    ),
    (
        PUNCTUALITY_TABLE,
        'x.y;Gare de départ;Date;DATE\n007;"ECUME";2024-01;"N/A"\n;5" gauge;;',
    ),
    (
        PUNCTUALITY_TABLE,
        f"{HEADER}\n2024-01;PERDUE; -4 ;\n2024-01;12;99999999999999999999;\n",
    ),
    (PUNCTUALITY_TABLE, HEADER),
    (PUNCTUALITY_TABLE, HEADER.replace(";", ",") + "\n2024-01,ECUME,1,\n"),
    (PUNCTUALITY_TABLE, "\n\n"),
    ("timetables", "a,b\n1,2\n"),
    (
        "gares",
        "Nom_Gare;Position géographique;Code commune\nVal-d'Écume;45, 1;01033\nNeuve;;\n",
    ),
    (
        "gares",
        "Code commune;Nom_Gare;Position géographique\n30189;Jumelle;46,2\n1;HORS CODE;47,3\n",
    ),
    ("gares", "Nom_Gare;Trigramme\nJumelle;JUM\n"),
    ("communes", "COM,DEP,REG\n30189,30,76\n1,2,3,4\n1033.0,1,84\n"),
    ("communes", "REG,DEP,COM,ARR\n76,34,30189,x\n"),
    (
        "departements",
        f'{DEPARTMENT_HEADER}\n30,"Garrigue, la",7,Sud\n1,Premier,84,Est\n01,\n',
    ),
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)

    def add_ids_and_shuffle(rows: list[tuple]) -> list[tuple]:
        return rng.sample([(index, *row) for index, row in enumerate(rows)], len(rows))

    write_tables(
        data_dir,
        regularite_liaisons=_add_duplicates(rng, _records(rng)),
        gares=add_ids_and_shuffle(
            [(name, None, position, code) for name, position, code in STATION_ROWS]
        ),
        communes=add_ids_and_shuffle(
            [("COM", *codes, None, parent) for *codes, parent in COMMUNE_ROWS]
        ),
        departements=add_ids_and_shuffle(DEPARTMENT_ROWS),
        station_aliases=ALIASES,
        foreign_labels=[("AILLEURS",), ("AILLEURS",)],
        weather_packed=_add_duplicates(rng, _generate_responses(rng)),
        weather_daily=_add_duplicates(rng, _generate_readings(rng)),
        landed_files=[
            make_landed_file(3 * index + 1, *file)
            for index, *file in add_ids_and_shuffle(FILES)
        ],
    )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(rows, len(rows))


def _records(rng: random.Random) -> list[dict]:
    def maybe_replace(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.1 else value

    # The last timestamp falls in a daylight saving gap in the test session's time zone.
    timestamps = [
        datetime(2023, 7, 1),
        datetime(2025, 1, 1, 0, 0, 0, 1),
        datetime(2024, 3, 10, 2, 30),
    ]
    return [
        make_record(
            record_id,
            maybe_replace(rng.choice(PERIODS), *EDGE_CASE_PERIODS),
            rng.choice(LABELS),
            maybe_replace(rng.choice(["TERMINUS", "JUMELLE"]), *LABELS),
            service=maybe_replace(rng.choice(["National", "Nuit"]), None, ""),
            journey_min=maybe_replace(rng.randint(1, 4) * 10, None, 0, -5),
            trains_planned=maybe_replace(rng.randint(20, 60), None, 0, -3),
            trains_cancelled=maybe_replace(rng.randint(0, 3), None, 70, -1, 20),
            late_arrivals=maybe_replace(rng.randint(0, 12), None, 80, -1, 0),
            late_over_15=maybe_replace(0, None, 9),
            late_over_60=maybe_replace(0, 1),
            mean_arrival_delay=maybe_replace(
                rng.uniform(5, 60), None, NAN, -2.5, 1e-300
            ),
            **{
                name: maybe_replace(100 / 6, None, NAN, 0.0, -0.0, 101.0)
                for name in CAUSE_PERCENTAGE_COLUMNS
            },
            remarks=rng.choice(COMMENT_VALUES),
            published_at=rng.choice(timestamps),
        )
        for record_id in range(-5, 900)
    ]


def _random_value(rng: random.Random) -> float | None:
    return rng.choice([None, NAN, 0.0, 30.0, 70.0, *[rng.randint(-100, 950) / 10] * 10])


def _generate_responses(rng: random.Random) -> list[dict]:
    def make_series(
        response_id: int, first_day: date, n_steps: int, position: tuple, **columns
    ) -> dict:
        measures = {
            name: [_random_value(rng) for _ in range(n_steps)] for name in MEASURES
        }
        return make_response(
            response_id, first_day, [0.0] * n_steps, position, **measures | columns
        )

    def slice_base_series(response_id: int, start: int, end: int) -> dict:
        measures = {name: base_series[name][start:end] for name in MEASURES}
        first_day = date(2023, 11, 1) + timedelta(days=start)
        return make_series(
            response_id, first_day, end - start, (46.001, 2.0), **measures
        )

    base_series = make_series(10, date(2023, 11, 1), 120, (46.0, 2.0))
    return [
        make_series(1, date(2022, 12, 20), 600, (45.0, 1.0)),
        make_series(2, date(2023, 12, 15), 40, (45.0, 1.0), offset=7200),
        make_series(3, date(2024, 1, 10), 10, (45.0, 1.0), step=DAY // 2),
        make_series(4, date(2023, 3, 1), 30, (45.0, 1.0), rain_sum=[1.0] * 29),
        make_series(5, date(2023, 2, 1), 200, (45.5, 1.5)),
        make_series(
            6, date(2023, 8, 25), 30, (45.5, 1.5), step=3 * DAY, offset=-18_000
        ),
        make_series(7, date(2023, 3, 1), 10, (45.5, 1.5)),
        make_series(8, date(2023, 2, 1), 400, (45.6, 1.5)),
        make_series(
            9, date(2023, 5, 1), 31, (45.6, 1.5), **dict.fromkeys(MEASURES, [NAN] * 31)
        ),
        base_series,
        slice_base_series(11, 45, 120),
        slice_base_series(12, 0, 50),
        make_series(13, date(2024, 6, 20), 30, (0.0, 0.0)),
        make_series(14, date(2024, 6, 1), 25, (-0.0, 0.0)),
        make_series(15, date(2023, 1, 1), 5, (47.0, 3.0), interval_s=0),
        make_series(16, date(2023, 1, 1), 5, (47.0, 3.0), snowfall_sum=None),
        make_series(17, date(2023, 1, 1), 0, (10.0, -179.95), time_end=0),
        make_series(18, date(1969, 12, 30), 4, (89.9, -170.0)),
    ]


def _generate_readings(rng: random.Random) -> list[dict]:
    readings = []
    for reading_id in range(500):
        day = date(2023, 12, 1) + timedelta(days=rng.choice([*range(70), -340, 230]))
        delay = timedelta(days=rng.choice([1, 1, 1, 10, 11, 45]))
        readings.append(
            make_reading(
                reading_id,
                day,
                None,
                rng.choice(
                    [(45.0, 1.0), (45.5, 1.5), (45.6, 1.5), (0.0, 0.0), (9.0, 9.0)]
                ),
                received_at=datetime(day.year, day.month, day.day) + delay,
                **{name: _random_value(rng) for name in MEASURES},
            )
        )
    return readings
