"""Generate a small warehouse of edge-case rows. All names, addresses and text are synthetic.

Covers ties, frozen clocks, gaps exactly at the thresholds, line numbers that span many blocks,
duplicates, nulls, truncated lines, and text that sorts differently in UTF-16 and code point order.
"""

import gzip
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from logscope.sources.tables import SCHEMAS

START_TIME = datetime(2025, 12, 20, 23, 58, tzinfo=UTC)

_FILE_NAMES = [
    *("gw-a.log", "gw-a.log.1", "gw-a.log.01", "gw-a.log.10", "gw-a.log.1234567890"),
    *(
        "gw-📦.log",
        "gw-ｱ.log",
        "solo",
        "-dash.log",
        "007",
        "db-a b%2F+[1]=*.log",
        "db-x/y.log.gz",
    ),
    *("_hidden", ""),
]
_THREADS = ["main", "Main", "w-1", "w-2", "w-10", "42", "", "📦", "ｱ"]
_TIME_DELTAS_MS = [
    0,
    0,
    1,
    7,
    7,
    30,
    999,
    1_000,
    2_000,
    4_999,
    5_000,
    30_000,
    60_000,
    60_001,
]
_LEVELS = ["INFO"] * 6 + ["WARN", "ERROR", "ERROR", "FATAL", "error", "WARNI", ""]
_CALL_SITES = [
    *(
        ("app.Db", "77"),
        ("app.Db", "077"),
        ("app.Db.Pool", "7"),
        ("app", "1"),
        ("app..Job.", "?"),
    ),
    *(("", ""), ("a:1", "2"), ("a", "1:2")),
]
_ENDPOINTS = ["process", "download", "Process"]
_LOCKS = ["a-1", "a-1", "A-1", "a_1"]
_TIME_ZONES = ["UTC"] * 5 + ["IST", "PST", "utc", "", None]
_INVALID_TIMESTAMPS = [
    *("", "02-30-26 10:00:00:000", "02-29-25 10:00:00:000", "01-01-26 24:00:00:000"),
    *("01-01-26 10:00:60:000", "01-01-2026 10:00:00:000", "01-01-26 10:00:00.000"),
    *("01-01-26 10:00:00:0000", "01-01-26 10:00:00:", "٠١-01-26 10:00:00:000"),
    *("00-10-26 10:00:00:000", "1-1-26 10:00:00:000"),
]
_EDGE_CASE_TIMESTAMPS = ["02-29-00 00:00:00:7", "12-31-99 23:59:59:99"]
_MESSAGES = [
    *("", " ", "ping", "ping", "ping", "ping ", "Ping", "null"),
    *("# no comment", "a,b\\c\\", "📦", "ｱ"),
    *(
        "rows=12 rows=007 Rows=1 _=5 a1=2 =3 big=1234567890 n=٣ t=1\tx",
        "v2 ٣ é9 x_1 <*> 100%s",
    ),
    *(
        "PoolDrained",
        "pooldrained twice POOLDRAINED",
        "pooldraİned",
        "next\u2028line\x85",
    ),
]
_STACK_TRACE_LINES = [
    *(
        "a.IoException",
        "a.IoException: Error: b.Error",
        "Caused by: b$c.StaleError: x",
        "Error",
    ),
    *(
        " a.IndentedException",
        "a.IoException ",
        "Caused by:  a.IoException",
        "\t... 3 more",
        "",
    ),
    *("at a.NoIndent(x)", "\tat (x)", "\tat a b(x)", " \t at a\tb(x)"),
]
_MALFORMED_HEADERS = [
    *(
        "[",
        "[1, 2, 3]",
        "[a b  [t] [i] [a] INFO  c:1 - x",
        "[a b c] 📦 [i] [a] INFO  c:1 - x",
    ),
    *("[a b c] [t] [i] [a] INFO  c - x", "[a b c] [t] [i] [a] 📦📦📦📦📦:1 - x"),
    *("[a b c] [t] [i] [a] INFO  c:1 -x", "[a b c] [t] [i] [a] "),
]
_NONSTANDARD_HEADERS = [
    "[  ] [] [] []  - xyz:",
    "[a b 📦 📦t📦 <i> {a} 📦📦📦📦📦📦: - ",
    '[a b c "t" "i" "a" "I"  "c":"1" - "',
    "[a b c] [t] [i] [a] INFO  app.A - key: value",
    "[a b c] [t] [i] [a] \tI\x01  \xa0c\t:\t1\x1f - x",
]


def write_tables(output_dir: Path, **tables: list[tuple]) -> Path:
    """Write every warehouse table as Parquet. Tables that are not provided are written empty."""
    arrow_types = {
        "string": pa.string(),
        "binary": pa.binary(),
        "bigint": pa.int64(),
        "int": pa.int32(),
        "boolean": pa.bool_(),
        "timestamp": pa.timestamp("us", "UTC"),
    }
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (c, arrow_types[sql_type]) for c, sql_type in map(str.split, ddl.split(","))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return output_dir


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> Path:
    """Write the edge-case warehouse. The rows are deterministic for a given seed."""
    rng = random.Random(seed)
    entries = [
        row for name in _FILE_NAMES for row in _generate_archived_entries(rng, name)
    ]
    lines = [
        row for name in _FILE_NAMES for row in _generate_collected_lines(rng, name)
    ]
    timestamps = [
        START_TIME + timedelta(minutes=rng.randrange(4), microseconds=n)
        for n in range(6)
    ]
    names = [*_FILE_NAMES[:7], None, "", ".", "..", "a/b", ".log"]
    return write_tables(
        output_dir,
        log_entries=_simulate_redelivery(rng, entries),
        log_lines=_simulate_redelivery(rng, lines),
        log_uploads=[
            (2**53 + index, rng.choice(names), rng.choice(timestamps), text)
            for index, text in enumerate(_generate_upload_texts(rng))
        ],
        saved_reports=[
            (
                report,
                file_name,
                rng.choice(timestamps),
                rng.choice([None, "", *[_generate_csv(rng)] * 5]),
            )
            for report in names
            if report is not None
            for file_name in rng.sample(
                ["a.csv", "ｱ.csv", "📦.csv", ".csv", "b.CSV", "_SUCCESS"], 3
            )
        ],
        file_requests=[
            (n, rng.choice(_ENDPOINTS), rng.choice(names), rng.choice(timestamps))
            for n in range(200)
        ],
        entry_labels=[
            (
                n,
                *rng.choice(entries)[:2],
                rng.choice([True, False, None]),
                rng.choice(timestamps),
            )
            for n in range(600)
        ],
        deployments=[
            (
                n,
                rng.choice(["gw", "db", "", "idle"]),
                rng.choice(["1", "2", None]),
                deployed_at,
            )
            for n, deployed_at in enumerate(
                START_TIME + timedelta(days=rng.randrange(12)) for _ in range(24)
            )
        ],
        zone_offsets=[("UTC", 0), ("IST", 330), ("PST", -480)],
        lock_entries=_simulate_redelivery(
            rng,
            [
                row
                for name in _FILE_NAMES[:9]
                for row in _generate_lock_entries(rng, name)
            ],
        ),
        log_files=_generate_log_files(rng),
    )


def _generate_events(rng: random.Random, count: int) -> list[tuple]:
    """Generate the fields from `ts_text` through `collected_at` for `count` entries."""
    event_time = START_TIME
    thread = "main"
    message = "ping"
    events = []
    freeze_start = rng.randrange(count + 1)
    for index in range(count):
        if not freeze_start <= index < freeze_start + 25:
            event_time += timedelta(milliseconds=rng.choice(_TIME_DELTAS_MS))
            if rng.random() < 0.08:
                event_time += timedelta(minutes=rng.choice([-3, 30, 30, 1_440, 2_880]))
            if rng.random() < 0.25:
                thread = rng.choice(_THREADS[: rng.choice([3, len(_THREADS)])])
        ts_text = f"{event_time:%m-%d-%y %H:%M:%S}:{event_time.microsecond // 1000:03d}"
        if rng.random() < 0.06:
            ts_text = rng.choice(
                [*_INVALID_TIMESTAMPS * 3, *_EDGE_CASE_TIMESTAMPS, *[ts_text[:-2]] * 6]
            )
        message = message if rng.random() < 0.3 else _generate_message(rng)
        caller_id = rng.randrange(60)
        ip = rng.choice(
            [
                None,
                "",
                f"{caller_id}",
                "0" if caller_id < 20 else f"{caller_id + caller_id % 3}",
            ]
        )
        account = rng.choice([None, "", f"{caller_id}", f"{caller_id}"])
        collected_at = event_time + timedelta(
            seconds=rng.choice([0.0005, 1, 600, 600.001, 700_000])
        )
        call_site = rng.choice(_CALL_SITES)
        level = rng.choice(_LEVELS)
        time_zone = rng.choice(_TIME_ZONES)
        events.append(
            (
                ts_text,
                time_zone,
                thread,
                ip,
                account,
                level,
                *call_site,
                message,
                collected_at,
            )
        )
    return events


def _generate_message(rng: random.Random) -> str:
    task, other_task = (f"{rng.choice('tT')}{rng.randrange(50)}" for _ in range(2))
    first_frame = rng.randrange(40)
    depth = rng.choice([1, 4, 5, 9, 10])
    frames = [
        f"\tat app.F{n}.run(F.java)" for n in range(first_frame, first_frame + depth)
    ]
    return rng.choice(
        [
            *rng.sample(_MESSAGES, 4),
            rng.choice(
                [f"begin task={task}", f"begin task={task} ", f"begin task={task}\n"]
            ),
            rng.choice(
                [f"begin task={task} parent={other_task}", f"begin task={task}"]
            ),
            f"end task={task} status={rng.choice(['ok', 'OK', 'failed', 'timed_out'])}",
            f"task={task} waits for task={other_task}",
            f"lock {rng.choice(_LOCKS)} {rng.choice(['acquired', 'released'])}",
            "\n".join(
                [
                    "a.TopException",
                    *rng.choices(_STACK_TRACE_LINES, k=3),
                    *frames,
                    frames[0],
                ]
            ),
        ]
    )


def _generate_line_numbers(rng: random.Random, count: int) -> list[int]:
    line_numbers = [rng.choice([-70, 0, 1, 1, 5])]
    while len(line_numbers) < count:
        line_numbers.append(
            line_numbers[-1] + rng.choices([1, 2, 1_000, 70_000], [85, 3, 6, 6])[0]
        )
    return line_numbers


def _generate_archived_entries(rng: random.Random, file_name: str) -> list[tuple]:
    events = _generate_events(
        rng, 500 if file_name == _FILE_NAMES[0] else rng.choice([1, 40, 120, 120])
    )
    return [
        (file_name, n, *event)
        for n, event in zip(_generate_line_numbers(rng, len(events)), events)
    ]


def _generate_lock_entries(rng: random.Random, file_name: str) -> list[tuple]:
    actions = [
        "acquired",
        "acquired",
        "released",
        "released",
        "requested",
        "refused",
        "Acquired",
    ]
    events = _generate_events(rng, 300)
    return [
        (
            file_name,
            line_number,
            *event[:-2],
            f"lock {rng.choice('aaAbc')} {rng.choice(actions)}",
            event[-1],
        )
        for line_number, event in zip(_generate_line_numbers(rng, len(events)), events)
    ]


def _generate_log_files(rng: random.Random) -> list[tuple]:
    """Generate valid and corrupt file contents, large and small, with regular and hidden names."""
    contents = {"empty": b"", "empty.gz": b"", "nothing.gz": gzip.compress(b"") * 2}
    contents |= {"_SUCCESS": b"x", "blank.gz": gzip.compress(b" \n" * 2_000, 0)}
    for num_entries in (1, 400):
        text = "\n".join(_generate_log_lines(rng, num_entries)).encode()
        compressed = gzip.compress(text)
        variants = {
            "log": text + b"\r\ncaf\xe9\r\xe2\x82",
            "log.crc": b"crc\0\0\0\2\0made up!",
            "GZ": text,
            "gz": compressed + compressed,
            "cut.gz": compressed[:-20],
            "no-trailer.gz": compressed[:-3],
            "checksum.gz": compressed[:-8] + bytes(4) + compressed[-4:],
            "tail.gz": compressed + b"x",
            "fake.gz": text,
        }
        contents |= {
            f"{num_entries}.{suffix}": content for suffix, content in variants.items()
        }
    prefixes = ["", ".", "_spool/a=1/_ [1] 50%+", f"{'long' * 60}/{'name' * 50}"]
    return [
        (prefix + name, content)
        for prefix in prefixes
        for name, content in contents.items()
    ]


def _generate_log_lines(rng: random.Random, num_entries: int) -> list[str]:
    lines = rng.choices([*_MESSAGES, *_MALFORMED_HEADERS], k=rng.choice([1, 3, 20]))
    for (
        ts,
        time_zone,
        thread,
        ip,
        account,
        level,
        class_name,
        class_line,
        message,
        _,
    ) in _generate_events(rng, num_entries):
        header = f"[{ts} {time_zone}] [{thread}] [{ip}] [{account}] {level:5} {class_name}:{class_line} - "
        lines += (header + rng.choice([message, f'"{message}"'])).split("\n")
        num_extra_lines = rng.choice([0] * 5 + [2])
        lines += rng.choices(
            [*_MALFORMED_HEADERS, *_NONSTANDARD_HEADERS, *_MESSAGES], k=num_extra_lines
        )
    return lines


def _generate_collected_lines(rng: random.Random, file_name: str) -> list[tuple]:
    texts = _generate_log_lines(
        rng, 200 if file_name == _FILE_NAMES[0] else rng.choice([0, 1, 30, 30])
    )
    texts[0] = rng.choice(["", "\ufeff"]) + texts[0]
    texts += rng.choices(
        ["\ufeffmark", "cr\rinside", "cr at end\r", "nul\x00", '\\"', "\t"], k=3
    )
    return [
        (file_name, line_number, text, START_TIME + timedelta(hours=rng.randrange(100)))
        for line_number, text in zip(_generate_line_numbers(rng, len(texts)), texts)
    ]


def _simulate_redelivery(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    delivered = rows + rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * 100
    rng.shuffle(delivered)
    return delivered


def _generate_upload_texts(rng: random.Random) -> list[str | None]:
    texts = ["\ufeff", "\ufeff\ufeff", "\n", "\r\r\n\n", "[", "x\r"]
    for _ in range(20):
        lines = _generate_log_lines(rng, rng.choice([0, 1, 25]))
        content = "".join(
            line + rng.choice(["\n", "\n", "\r\n", "\r"]) for line in lines
        )
        texts.append(rng.choice(["", "\ufeff"]) + content)
    for _ in range(20):
        text = rng.choice(texts)
        truncate_at = rng.choice([None, rng.randrange(len(text)) + 1])
        texts.append(text[:truncate_at] + rng.choice(["", "", "é"]))
    texts += [
        "x" * 2_048,
        "x" * 2_049,
        "x" * 4_096,
        "x" * 4_095 + "y",
        None,
        None,
        "",
        "",
        "",
    ]
    rng.shuffle(texts)
    return texts


def _generate_csv(rng: random.Random) -> str:
    gaps = ["", "0.0", "1700.0", "1.0E7", "2.5E9", "12", "100E-2"]
    gaps += ["1.5", "1.25E1", "slow", " 1", "NaN"]
    texts = [
        *_MESSAGES,
        'say "hi"',
        "two\nlines",
        "cr\r\nlf\r",
        '\\"',
        '","',
        '"',
        " padded ",
    ]
    records = [["heading"] * 9]
    for _ in range(rng.choice([0, 30])):
        line_number = rng.choice([*map(str, range(-1, 8)), "N/A", "", "1.0"])
        fields = [line_number, rng.choice(gaps), *rng.choices(texts, k=8)]
        records.append(fields[: rng.choice([9] * 9 + [1, 4, 8, 10])])
    quoted = [
        ['"' + f.replace("\\", "\\\\").replace('"', '\\"') + '"' for f in r]
        for r in records
    ]
    return "".join(",".join(record) + "\n" for record in quoted)
