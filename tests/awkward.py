"""A small edge-case dataset with ties, nulls, boundary values and hot keys.

All data, including the corrupted lines, is synthetic.
"""

from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

from flowloom import schemas
from flowloom.schemas import LONG, TEXT, TIME, build_schema
from tests.rows import (
    HEADER,
    make_flow,
    make_summary_line,
    make_summary_filename,
    write_parquet,
)

SCHEMAS = {
    "flows": schemas.FLOWS,
    "flow_history": schemas.HISTORY,
    "loaded_files": build_schema(("file_name load_date checksum", TEXT)),
    "summary_lines": build_schema(
        ("file_name", TEXT),
        ("delivered_at", TIME),
        ("line_no", LONG),
        ("line_text", TEXT),
    ),
    "capture_lines": build_schema(
        ("path", TEXT), ("delivered_at", TIME), ("line_no", LONG), ("line_text", TEXT)
    ),
    "as_public": schemas.REGISTRY_LINES,
    "as_private": schemas.REGISTRY_LINES,
    "pinned_institutions": schemas.PINNED,
    "interface_filters": schemas.INTERFACE_FILTERS,
}

ROUTERS = ["bdr1.velm", "bdr2.velm", "pe1.tarn", "4.20", "Zoë 5%+", "v6.only"]
FOLDERS = {"bdr1.velm": ["ipv4", "ipv4", "ipv6", "."], "v6.only": ["ipv6"]}
CAPTURE_DAYS = [
    date(2024, 1, 30),
    *(date(2024, 2, n) for n in (5, 6, 13, 15, 29)),
    date(2024, 3, 10),
]
UNSET_CLOCK = datetime(1969, 12, 31, 23, 59, 59)
HISTORY_DAYS = [
    date(2023, 10, 31),
    date(2023, 11, 20),
    date(2024, 1, 1),
    date(2024, 1, 10),
]

AS_OWNERS = [
    ("OPER-AS Backbone Research", "AU"),
    ("MU-AS Marrowick University", "AU"),
    ("MU-AP - Marrowick University", "au"),
    ("EX-AS NORTH Telescope", "US"),
    ("EX-AS SOUTH Telescope", "US"),
    ("Shared Lab", "US"),
    ("Shared Lab", "GB"),
    ("Shared Lab", None),
    ("All Other", "ZZ"),
    (None, "NZ"),
    ("", ""),
    ("ONLY-AS ", "NA"),
    ('AS1-NET Hosting, "Inc." \\ Uni', "DE"),
    ("  Padded College ", "NZ"),
    ("Two\nLine School\r\n", "JP"),
    ("Университет 🛰 Lab", "PL"),
    ("Университет ～ Lab", "PL"),
    ("BIGLAB-AS Bigdata Org", "CH"),
    ("Tiny Communications", "CA"),
    ("Reseau " + "très long " * 120, "FR"),
    ("Otterwick Reasearch Institute", "NZ"),
    *((f"NET-AS Institute {n}", ["AU", "NZ", "IN", "ZA"][n % 4]) for n in range(25)),
    *((f"Carrier {n}", "BR") for n in range(20)),
]
AS_NUMBERS = [64496 + n if n < 30 else 4_200_000_000 + n for n in range(len(AS_OWNERS))]
PINNED = [
    "au.Marrowick University",
    "nz.Otterwick Research Institute",
    "zz.All Other",
    'au.Never, "Seen"',
    "us.Telescope",
]

# Sampled sizes around the noise threshold of 10^9, and time offsets around 2 and 60 seconds.
BYTE_COUNTS = [0, -40, 40, 40, 1500, 10**6, 5 * 10**8, 10**9 - 1, 10**9, 25 * 10**8]
OFFSET_SECONDS = [
    0,
    0,
    0.5,
    2,
    2.000001,
    4,
    14,
    16,
    17.999999,
    18,
    60,
    120,
    180.000001,
    1800,
    3600.000001,
]


def write_dataset(folder: Path, tables: dict[str, list]) -> str:
    """Write a dataset folder. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)
    public = [
        (64500, "Superseded", "DE"),
        *((n, *owner) for n, owner in zip(AS_NUMBERS, AS_OWNERS)),
    ]
    private = [
        (64514, "Replaced Twice", "AU"),
        (64514, "PRIV-AS Tiny Foundation", None),
        (64497, "OTHER-AS Marrowick University", "AU"),
        (65000, "Private School", "NZ"),
    ]
    loaded_files = [
        make_summary_filename("pe1.tarn", date(2024, 2, 5)),
        make_summary_filename("pe1.tarn", date(2024, 2, 5)),
        make_summary_filename("bdr1.velm", date(2024, 1, 1)),
        make_summary_filename("gone", date(2024, 1, 1)),
        make_summary_filename("BDR2.VELM", date(2024, 2, 5)),
        "notes.txt",
    ]
    tables = {
        "flows": _flows(rng),
        "flow_history": _random_history_rows(rng),
        "loaded_files": [
            (name, f"2024-02-{20 - n}") for n, name in enumerate(loaded_files)
        ],
        "summary_lines": _summary_lines(rng),
        "capture_lines": _capture_lines(),
        "as_public": [(3 * n, *line) for n, line in enumerate(public)],
        "as_private": [(3 * n, *line) for n, line in enumerate(private)],
        "pinned_institutions": [(10 * n - 5, label) for n, label in enumerate(PINNED)],
        "interface_filters": [
            ("bdr1.velm", 1),
            ("bdr1.velm", 1),
            ("4.20", 99),
            ("gone", 2),
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_dataset(folder, tables)


def _random_traffic_fields(rng: Random) -> dict:
    def random_as_number() -> int | None:
        return rng.choice(
            rng.choice([AS_NUMBERS, AS_NUMBERS, [64496] * 6 + [None, 0, 7, 65000]])
        )

    return {
        "sas": random_as_number(),
        "das": random_as_number(),
        "ra": rng.choice(["192.0.2.9", "192.0.2.10", None, "", ' odd,"ra" ']),
        "ibyt": rng.choice(BYTE_COUNTS),
        "ipkt": rng.choice([0, 1, 700]),
        "obyt": rng.choice([None, None, 3]),
    }


def _flows(rng: Random) -> list[dict]:
    rows = []
    for _ in range(1500):
        router = rng.choice(ROUTERS)
        capture_day = rng.choice(CAPTURE_DAYS)
        # On the last day, this time falls in the DST gap in many time zones.
        base_time = datetime.combine(capture_day, time(2, 29, 50))
        base_time = rng.choice(
            [base_time] * 8 + [base_time + timedelta(1), UNSET_CLOCK]
        )
        start = base_time + timedelta(seconds=rng.choice(OFFSET_SECONDS))
        end = start + timedelta(
            seconds=rng.choice([-5, 0, 0, 10, 310.25, 3600, 3600.000001])
        )
        rows.append(
            make_flow(
                **_random_traffic_fields(rng),
                router=router,
                folder=rng.choice(FOLDERS.get(router, ["."])),
                capture_day=capture_day,
                slot=rng.choice(["0000", *["0230", "2355"] * 8]),
                ts=start,
                te=end,
                tr=rng.choice([None, start, end]),
                sp=rng.choice([22, 22, 22, rng.randrange(1024)]),
                pr=rng.choice(["TCP", "TCP", "tcp", ""]),
                in_if=rng.choice([1, 2, None]),
            )
        )
    # A flood with more tied rows than the daily top-N keeps, in more slots than a percentile drops.
    flood = {"router": "bdr1.velm", "folder": "ipv4", "in_if": 1}
    rows += [
        make_flow(**flood, sas=n or None, das=64497, sp=n, ibyt=40) for n in range(1050)
    ]
    rows += [
        make_flow(
            **flood,
            capture_day=day,
            slot=f"{n // 12:02}{n % 12 * 5:02}",
            dp=n,
            ibyt=n % 50,
        )
        for day in CAPTURE_DAYS[2:4]
        for n in range(240)
    ]
    return rows + rng.choices(rows, k=200)


def _random_history_rows(rng: Random) -> list[dict]:
    days = [*HISTORY_DAYS * 5, *CAPTURE_DAYS[:2], date(2024, 2, 15)]
    rows = [
        make_flow(
            **_random_traffic_fields(rng),
            router=rng.choice(ROUTERS),
            capture_day=rng.choice(days),
        )
        for _ in range(700)
    ]
    null_counter_rows = [
        row | {"ibyt": None, "ipkt": None, "das": AS_NUMBERS[-1]} for row in rows[:30]
    ]
    null_source_month = [make_flow(capture_day=date(2023, 8, 1), sas=None)]
    return rows + null_counter_rows + null_source_month + rng.choices(rows, k=20)


def _summary_lines(rng: Random) -> list[tuple]:
    def make_line(**fields) -> str:
        return make_summary_line(
            **{"sas": rng.choice(AS_NUMBERS), "ra": "192.0.2.9", **fields}
        )

    def make_file_lines() -> list[str]:
        return [
            HEADER,
            *(make_line() for _ in range(5)),
            *[make_summary_line(ibyt="     12", ra=" \tkept tab\r") + "\r"] * 2,
            make_line(
                ibyt="", sas=" ", sp="http", tr="never", sa='"unclosed', ra='"a\rb'
            ),
            make_line(ipkt="0" * 17 + "7"),
            make_line(ipkt="0" * 18 + "7"),
            make_line(ibyt="1.2 M"),
            make_line(ibyt="-5"),
            make_line(ibyt="١٢"),
            make_line(das="1.10"),
            make_line(ts="2023-02-29 00:00:00"),
            make_line(te="2023-11-20 24:00:00"),
            make_line(te="2023-11-20 23:59:60"),
            make_line(ts="2023-11-20T10:00:00"),
            make_line(ts=""),
            make_line()[:60],
            make_line() + make_line(),
            HEADER + "\r",
            "",
            " \r",
            "Summary",
        ]

    deliveries = [
        (make_summary_filename("bdr1.velm", date(2024, 1, 1)), make_file_lines()),
        (make_summary_filename("bdr2.velm", date(2024, 1, 1)), make_file_lines()),
        (make_summary_filename("bdr2.velm", date(2024, 1, 1)), make_file_lines()),
        (make_summary_filename("pe1.tarn", date(2023, 11, 20)), [HEADER]),
        (make_summary_filename("pe1.tarn", date(2023, 11, 20)), make_file_lines()),
        (make_summary_filename("Zoë 5%+", date(2024, 1, 10)), make_file_lines()),
        (make_summary_filename("a.20230101", date(2001, 1, 1)), make_file_lines()),
        (make_summary_filename("4.20") + ".tmp", make_file_lines()),
        (make_summary_filename("4.20").upper(), make_file_lines()),
        (make_summary_filename(""), make_file_lines()),
        ("aggregated_netflow.4.20.20231131.csv", make_file_lines()),
    ]
    return _build_delivery_rows(deliveries)


def _capture_lines() -> list[tuple]:
    def make_line(**fields) -> str:
        return make_summary_line(
            **{"flg": "A", "sas": 64497, "das": 64500, "ibyt": 10**9, **fields}
        )

    valid_lines = [
        make_line(),
        make_line() + "\r",
        make_line(sas=64501, td=" -0.5", ra='"a', tr="2024-03-10 02:30:00.125"),
    ]
    invalid_lines = [
        make_line(flg=""),
        make_line(dp=2**31),
        make_line(cl="1e3"),
        make_line(ts="2024-03-10 24:00:00"),
        make_line()[:70],
    ]
    return _build_delivery_rows(
        [
            ("4.20/nfcapd.202403100000.csv", valid_lines),
            ("4.20/nfcapd.202403100000.csv", [HEADER]),
            (
                "4.20/nfcapd.202403100230.csv",
                [HEADER, *valid_lines, "", *invalid_lines],
            ),
            ("4.20/nfcapd.202403110005.csv", valid_lines),
            ("Zoë 5%+/nfcapd.202403100000.csv", valid_lines),
            ("Zoë 5%+/ipv4/nfcapd.202403100000.csv", valid_lines[:1]),
            ("Zoë 5%+/ipv6/nfcapd.202403100000.csv", valid_lines),
            ("4.20/IPV4/nfcapd.202403100000.csv", valid_lines),
            ("4.20/nfcapd.202403100060.csv", valid_lines),
            ("nfcapd.202403100000.csv", valid_lines),
        ]
    )


def _build_delivery_rows(deliveries: list[tuple[str, list[str]]]) -> list[tuple]:
    return [
        (name, datetime(2024, 2, 1, hour), line_no, text)
        for hour, (name, lines) in enumerate(deliveries)
        for line_no, text in enumerate(lines, start=1)
    ]
