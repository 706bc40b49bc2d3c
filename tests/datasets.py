"""Small raw test tables. All people, addresses and corrupt values are synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from itertools import count
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from paystrata.sources.feeds import FEEDS, USERS, Feed

LOADED_AT = datetime(2024, 6, 1)

_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ARCHIVE_SCHEMA = {
    "row_no": "bigint",
    "feed": "string",
    "file_name": "string",
    "line": "string",
}

# A batch small enough to verify by hand. The spaces around one status are intentional.
WORKED_EXAMPLE = {
    "users.csv": """\
user_id,name,email,created_at
U00001,Ana Ruiz,ana@example.com,2023-01-05
U00002,José Peña,,2023-02-10
U00003,Luz Mora,luz@example.com,2023-03-15
U00004,No Purchases,none@example.com,2023-04-20
U00001,Later Copy,copy@example.com,2023-05-25
""",
    "transactions.csv": """\
transaction_id,user_id,amount,status,created_at
T0000001,U00001,100.0,SUCCESS,2024-01-01 23:50:00
T0000002,U00001,200.0,Failed,2024-01-02 00:10:00
T0000003,U00002,300.0, success ,2024-01-02 12:00:00
T0000004,U00003,700.0,success,2024-02-01 08:00:00
T0000005,U00002,-50.0,success,2024-02-02 09:00:00
T0000006,U99999,60.0,success,2024-02-03 09:00:00
T0000007,U00002,70.0,pending,2024-02-04 09:00:00
T0000008,U00002,0.0,success,2024-02-05 09:00:00
T0000009,U00003,90.0,success,2024-02-06 09:00:00
T0000005,U00002,50.0,success,2024-02-02 09:00:00
""",
    "transaction_details.csv": """\
detail_id,transaction_id,payment_method,channel,processing_time_ms
D00000001,T0000001,card,web,800.0
D00000002,T0000001,CARD,WEB,600.0
D00000003,T0000002,wallet,mobile,500.0
D00000004,T0000003,pse,api,
D00000005,T0000004,card,mobile,700.0
D00000006,T0000004,bank_transfer,api,200.0
D00000007,T0000005,cash,web,900.0
D00000008,T9999999,cash,web,900.0
D00000003,T0000002,cash,api,100.0
""",
}


def write_files(directory: Path, files: dict[str, str]) -> str:
    """Write text files verbatim and return the directory path."""
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def write_rows(path: Path, columns: dict[str, str], rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file."""
    schema = pa.schema([(name, _TYPES[dtype]) for name, dtype in columns.items()])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema), path
    )


def to_raw_rows(*records: Sequence, first_row_no: int = 1) -> list[tuple]:
    """Convert records to raw rows with sequential row numbers and the same load timestamp."""
    return [
        (row_no, *record, LOADED_AT)
        for row_no, record in enumerate(records, first_row_no)
    ]


def write_raw(directory: Path, users=(), transactions=(), details=(), lines=()) -> str:
    """Write the raw tables and return the directory path."""
    for feed, rows in zip(FEEDS, (users, transactions, details)):
        write_rows(directory / f"{feed.raw_table}.parquet", feed.raw_columns, rows)
    write_rows(directory / "raw_csv_lines.parquet", _ARCHIVE_SCHEMA, lines)
    return str(directory)


class EdgeCaseFeeds:
    """Seeded generator of feeds with a high rate of edge cases.

    Covers duplicate and null IDs, skewed user and transaction keys, tied amounts and timestamps,
    gaps exactly at the thresholds, daylight-saving transitions, and load timestamps that are out
    of ``row_no`` order.
    """

    MOMENTS = (
        datetime(2024, 3, 10, 1, 30),
        datetime(2024, 3, 11, 5, 45),
        datetime(2024, 3, 12, 23, 30),
        datetime(2024, 3, 31, 23, 45),
        datetime(2024, 11, 3, 0, 45),
        datetime(2024, 12, 31, 23, 30),
        datetime(2025, 2, 14, 11, 55),
    )
    GAPS = (0, 0, 1, 299, 300, 301, 600, 601, 900, 1800, 1801, 3600)
    LOADS = (datetime(2024, 9, 30), datetime(2024, 12, 31), datetime(2025, 2, 28))
    LOAD_DELAYS = (
        0,
        1,
        43_200_000_000,
        86_400_000_000,
        86_400_000_001,
        172_800_000_000,
    )
    NAMES = (
        "Ana",
        " ANA\u00a0",
        "Inés",
        "Ine\u0301s",
        'Bar "El, Sol"',
        "a\\b",
        "🛒",
        "",
        "N/A",
    )
    EMAILS = ("shared@x.test", " Shared@X.test", "no mail", "", None)
    AMOUNTS = (100.0,) * 8 + (
        0.1,
        0.2,
        2.5,
        4999.99,
        6000.5,
        123456.89,
        0.0,
        -0.0,
        -5.0,
        nan,
        None,
    )
    STATUSES = ("success", "SUCCESS", "\u2003Success\n", "failed", "\tFAILED\u00a0") * 3
    BAD_STATUSES = ("pending", "suc cess", "", None)
    BAD_DATES = (
        "soon",
        "2024-02-30 10:15:00",
        "2024-03-10T01:30:00",
        "2024-3-1",
        "2024-03-10\n",
    )
    METHODS = (
        "card",
        "CARD",
        "card",
        "Bank_Transfer",
        "wallet",
        "card ",
        "DÉBITO",
        "",
        None,
    )
    CHANNELS = ("web", "WEB", "mobile", "api", " web", "kiosk", None)
    LATENCIES = (100.0, 100.0, 120.0, 249.5, 250.0, 300.0) * 4 + (
        -3.0,
        3000.0,
        30000.0,
        nan,
        None,
    )

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def write(self, directory: Path) -> str:
        return write_raw(
            directory,
            self._raw(self.user, 150),
            self._raw(self.transaction, 1500),
            self._raw(self.detail, 1500),
            self._archive(),
        )

    def user(self) -> tuple:
        email = self.pick((*self.EMAILS, f"p{self.random.randrange(40)}@x.test"))
        signup = self.pick(
            ("2024-02-09", "2024-03-10 02:30:00", "2024-12-01", "2023-05-05", None)
        )
        user_id = "U1" if self.random.random() < 0.1 else self._id("U", 90)
        return user_id, self.pick((*self.NAMES, None)), email, signup

    def transaction(self) -> tuple:
        user_id = "U1" if self.random.random() < 1 / 3 else self._id("U", 110)
        offset = timedelta(seconds=self.pick(self.GAPS) + self.pick(self.GAPS))
        event_time = self.pick(self.MOMENTS) + offset
        created_at = self.pick((str(event_time),) * 20 + (str(event_time.date()), None))
        status = self.pick(self.STATUSES)
        corruption_draw = self.random.random()
        if corruption_draw < 0.08:
            status = self.pick(self.BAD_STATUSES)
            created_at = self.pick((*self.BAD_DATES, created_at))
        elif corruption_draw < 0.12:
            user_id = self.pick(("u1", " U1", "nobody"))
            created_at = self.pick(self.BAD_DATES)
        return self._id("T", 1000), user_id, self.pick(self.AMOUNTS), status, created_at

    def detail(self) -> tuple:
        transaction_id = self._id("T", 8 if self.random.random() < 0.2 else 1000)
        method_and_channel = self.pick(self.METHODS), self.pick(self.CHANNELS)
        return (
            self._id("D", 3000),
            transaction_id,
            *method_and_channel,
            self.pick(self.LATENCIES),
        )

    def _id(self, prefix: str, cardinality: int) -> str | None:
        if self.random.random() < 0.04:
            return self.pick((None, None, ""))
        return f"{prefix}{self.random.randrange(cardinality)}"

    def _raw(self, make_record, num_rows: int) -> list[tuple]:
        row_numbers = self.random.sample(range(2**40), num_rows)
        return [(row_no, *make_record(), self._load_time()) for row_no in row_numbers]

    def _load_time(self) -> datetime:
        return self.pick(self.LOADS) + timedelta(
            microseconds=self.pick(self.LOAD_DELAYS)
        )

    def _archive(self) -> list[tuple]:
        files = [
            (
                "rates",
                "rates.csv",
                ["code,rate,NA,code", "7,1e3,,x", '"8",.5,NULL', "-9,5.,,y,z"],
            ),
            ("users", "header only.csv", ["user_id,name"]),
        ]
        for feed, make_record in zip(FEEDS, (self.user, self.transaction, self.detail)):
            columns, num_records = list(feed.columns), 20 if feed is USERS else 120
            headers_by_file = {
                "z plain.csv": columns,
                "a/reversed ñ+%20*.csv": columns[::-1],
                "": [*columns, "branch_code"],
                "short.csv": columns[:2] + columns[3:],
            }
            for file_name, header in headers_by_file.items():
                lines = [
                    self._line(feed, make_record(), header) for _ in range(num_records)
                ]
                files.append((feed.name, file_name, [",".join(header), *lines, ""]))
        row_nos = count(5, 7)
        return [
            (next(row_nos), feed, name, line)
            for feed, name, lines in files
            for line in lines
        ]

    def _line(self, feed: Feed, record: tuple, header: list[str]) -> str:
        values = dict(zip(feed.columns, record))
        fields = [self._field(values.get(name, 12)) for name in header]
        return ",".join(self.pick([fields] * 20 + [fields[:-1], [*fields, "surplus"]]))

    def _field(self, value) -> str:
        if value is None:
            value = self.pick(("", "NA", "NULL", "#N/A N/A", "<NA>"))
        elif isinstance(value, float) and self.random.random() < 0.1:
            value = self.pick(("$48000", "1d", " 12", "inf", "1e2", "+7.", "1,5"))
        text = str(value)
        if self.random.random() < 0.1 or any(char in text for char in ',"\n'):
            return '"' + text.replace('"', '""') + '"'
        return text
