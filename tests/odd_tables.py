"""Small edge-case tables for the tests. All data, including the corrupted text, is synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tracksieve.schema import AUDIO_FEATURES, SCALED_FEATURES, TRACK_FIELDS

_TEXT = [(name, pa.string()) for name in TRACK_FIELDS]
_SCORE = [
    ("track_id", pa.string()),
    ("run_date", pa.date32()),
    ("model_name", pa.string()),
    ("liked", pa.int32()),
    ("like_probability", pa.float64()),
]
_RANKED = [("engagement_score", pa.float64()), ("popularity", pa.int32())]
_CREDITS = [("artists", pa.string()), ("track_genre", pa.string())]
SCHEMAS = {
    "raw_tracks": [("row_id", pa.int64()), *_TEXT],
    "track_updates": [
        ("update_id", pa.int64()),
        ("fetched_at", pa.timestamp("us")),
        ("arrived_at", pa.timestamp("us")),
        *_TEXT,
    ],
    "track_lines": [
        ("file_id", pa.int64()),
        ("line_no", pa.int64()),
        ("line_text", pa.string()),
    ],
    "track_features": [
        ("track_id", pa.string()),
        ("liked", pa.int32()),
        *_RANKED,
        ("track_name", pa.string()),
        *((name, pa.float64()) for name in SCALED_FEATURES),
        *_CREDITS,
    ],
    "holdout_scores": [*_SCORE, *_RANKED, ("track_name", pa.string()), *_CREDITS],
    "fold_scores": [*_SCORE, ("fold_no", pa.int32())],
}

NAMES = [
    *(
        "Plain",
        "plain ",
        " PLAIN",
        "   ",
        "null",
        "NA",
        "NaN",
        "#first",
        "a,b",
        "tab\there",
    ),
    *(
        'say "hi"',
        '"',
        '""',
        '"quoted"',
        'end"',
        '",',
        "back\\slash",
        "end\\",
        '\\"',
        "it's",
    ),
    *(
        "two\nlines",
        "cr\rhere",
        "crlf\r\nhere",
        "\n",
        "\r",
        "\r\n",
        "ends\n",
        "\xa0nbsp",
    ),
    *("Café", "Café", "CAFÉ", "ハツドノ", "Мемазо", "🎧" * 50, "ﬁ", "long " * 1_000),
]
ARTISTS = [
    "Ana",
    "ana",
    " Ana ;Bo",
    "Ana;Ana; Ana",
    ";;",
    "Bo;;Cy;",
    "É;É",
    " ",
    "",
    None,
]
GENRES = [
    *(
        "dub",
        "Dub",
        " dub ",
        "a/b",
        "4:7",
        "névoa",
        "r&b",
        "007",
        "1e3",
        "x=y",
        "100%",
        " ",
        "",
    ),
    *("__HIVE_DEFAULT_PARTITION__", "null", "wide" * 100, None),
]
POPULARITIES = [
    *(
        " 7 ",
        "+7",
        "007",
        "\t61\n",
        "-0",
        "0",
        "60",
        "61",
        "100",
        "101",
        "-1",
        "0" * 30 + "9",
    ),
    *(
        "55.0",
        "55.5",
        "1e1",
        "x",
        "٧",
        "2147483647",
        "2147483648",
        "-2147483648",
        "+",
        " ",
        "",
    ),
    *("7\x00", "\xa07", "+ 7", "7 7", "7.", "+-7", "\x0b7\x0c", None),
]
NUMBERS = [
    *(
        ".5",
        "5.",
        "+.5e+0",
        "2.7e-06",
        "1E0",
        " 0.5 ",
        "\x0b0.5\x0c",
        "0",
        "-0.0",
        "1.004",
        "90",
    ),
    *(
        "89.99",
        "129.99",
        "130",
        "-60",
        "-60.01",
        "0.01",
        "1e-999",
        "1e999",
        "NaN",
        "inf",
    ),
    *(
        "-Infinity",
        "0,5",
        "120 bpm",
        "1d",
        "1f",
        "0x1p-1",
        "1_0",
        ".",
        "e5",
        "1e",
        "--1",
    ),
    *("1 2", "1.2.3", "1e1.5", "1-", "+ 1", "\x010.5", " ", "", None),
]
IDS = ["a", "A", "a ", "é", "￿", "🎧", "it's", "back\\slash", "${id}"]
PROBABILITIES = [
    0.0,
    -0.0,
    0.5,
    1.0,
    0.57,
    0.29,
    0.58,
    0.1,
    0.7,
    0.5000001,
    1.5,
    -0.1,
    None,
]
FEED_START = datetime(2025, 3, 3)


def make_track(rng: random.Random, **overrides) -> dict:
    """Return the string fields of a valid track, with the given overrides applied."""
    return {
        "track_id": f"t{rng.getrandbits(48):x}",
        "track_name": rng.choice(NAMES),
        "artists": rng.choice(ARTISTS),
        "track_genre": rng.choice(GENRES),
        "popularity": str(rng.randint(0, 100)),
        **{name: f"{rng.random():.3f}" for name in AUDIO_FEATURES},
        "liveness": "0.1",
        "loudness": f"{rng.uniform(-60, 0):.2f}",
        "tempo": f"{rng.uniform(40, 220):.1f}",
        **overrides,
    }


def _make_raw_rows(rng: random.Random) -> list[dict]:
    rows = [make_track(rng, track_name=name) for name in [*NAMES, "", None]]
    rows += [make_track(rng, popularity=value) for value in POPULARITIES]
    for field in ("energy", "loudness", "tempo"):
        rows += [make_track(rng, **{field: value}) for value in NUMBERS]
    rows += [make_track(rng, track_id=value) for value in [*IDS, "", None] * 3]
    rows += [
        make_track(rng, track_id="bad first", tempo=tempo)
        for tempo in ("0", "100", "0")
    ]
    rows += [
        make_track(rng, track_id="gap first", energy=energy)
        for energy in (None, "0.1", "0.2")
    ]
    duplicate = make_track(rng, tempo="90", energy="0")
    rows += [
        duplicate,
        {**duplicate, "tempo": "90.0", "energy": "-0.0"},
        dict.fromkeys(TRACK_FIELDS),
    ]
    return rows + [make_track(rng, track_id="hot") for _ in range(len(rows) // 2)]


def raw_tracks() -> list[dict]:
    return [
        {"row_id": 3 * n - 5, **row}
        for n, row in enumerate(_make_raw_rows(random.Random(1)))
    ]


def track_updates() -> list[dict]:
    rng = random.Random(2)
    delays = [timedelta(seconds=seconds) for seconds in (0, 60, 3_600, 3_601, 864_000)]
    rows = []
    for index, fields in enumerate(_make_raw_rows(rng)):
        fetched_at = FEED_START + timedelta(
            hours=12 * rng.randrange(40), seconds=-rng.randrange(2)
        )
        rows.append(
            {
                "update_id": rng.getrandbits(40),
                "fetched_at": None if index % 23 == 22 else fetched_at,
                "arrived_at": fetched_at + rng.choice(delays),
                **fields,
            }
        )
    return rows + rng.sample(rows, 30) + [rows[-1]] * 100


def to_csv_record(values: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def track_lines() -> list[dict]:
    rng = random.Random(3)
    fields = list(TRACK_FIELDS)

    def to_csv_lines(header: list[str], rows: list[dict]) -> list[str]:
        return [
            to_csv_record(header),
            *(to_csv_record([row.get(n) for n in header]) for row in rows),
        ]

    tracks = [
        make_track(rng, track_id=value)
        for value in ("hot", "a", "own", "own", "", None)
    ]
    valid_line = to_csv_record(
        list(make_track(rng, track_name="Name", artists="A", track_genre="g").values())
    )
    edge_case_lines = [
        "",
        ",",
        valid_line + ",",
        valid_line[:-9],
        valid_line + "\r",
        valid_line + "\n",
        to_csv_record(fields),
    ]
    edge_case_lines += [
        valid_line.replace("Name", name)
        for name in (
            '"open',
            'in"side',
            '"a"b',
            ' "a"',
            '"a" ',
            "a,b",
            "a\nb",
            '""',
            '"\\"',
            '"""',
        )
    ]
    files = [
        to_csv_lines(fields, _make_raw_rows(rng)) + edge_case_lines,
        to_csv_lines(["", *reversed(fields), "album"], tracks),
        to_csv_lines(
            [name for name in fields if name not in ("track_id", "artists")],
            tracks + tracks,
        ),
        to_csv_lines([name for name in fields if name != "tempo"], tracks),
        to_csv_lines(["Track_Id", " artists", *fields[1:]], tracks),
        [to_csv_record([*fields, "tempo"]), valid_line + ",0"],
        [",".join(f'"{name}"' for name in fields), valid_line],
        ['"' + to_csv_record(fields), valid_line],
        to_csv_lines(fields, []),
    ]
    rows = [
        {"file_id": 100 - file_no, "line_no": line_no, "line_text": text}
        for file_no, lines in enumerate(files)
        for line_no, text in enumerate(lines)
    ]
    rows.append({"file_id": 7, "line_no": 4, "line_text": valid_line})
    return rows + rows[:20]


def _make_track_attributes(rng: random.Random) -> dict:
    popularity = rng.randint(0, 100)
    return {
        "liked": int(popularity > 60),
        "engagement_score": rng.choice([0.5, 0.3, 0.1 + 0.2, rng.random()]),
        "popularity": popularity,
        "track_name": rng.choice([*NAMES, ""]),
        "artists": rng.choice(ARTISTS),
        "track_genre": rng.choice(GENRES + ["hot"] * 8),
    }


def track_features() -> list[dict]:
    rng = random.Random(4)
    rows = []
    for track_id in [*IDS, "", *(f"t{n}" for n in range(400))]:
        row = {"track_id": track_id, **_make_track_attributes(rng)}
        row |= {name: rng.gauss(0.4 * row["liked"], 1) for name in SCALED_FEATURES}
        row["feat_liveness"] = 0.1
        row["feat_valence"] = 0.7 * row["liked"]
        row["feat_tempo"] = 1_000 + rng.random()
        row["feat_tempo_bucket"] = rng.choice([-1.7182818, 0.0, -0.0, 0.0, 1.1415926])
        rows.append(row)
    rows[3] |= {
        "track_genre": "alone",
        "popularity": 60,
        "liked": 1,
        "feat_valence": 0.7,
    }
    return rows


def holdout_scores() -> list[dict]:
    rng = random.Random(5)
    both_models = ("gbt", "random_forest")
    runs = [
        (500, both_models, {}),
        (40, both_models, {"liked": 0}),
        (40, ("random_forest",), {}),
        (300, (*both_models, "GBT"), {}),
        (10, ("linear",), {}),
        (10, both_models, {"like_probability": None}),
        (10, both_models, {"like_probability": 0.9}),
        (260, both_models, {"liked": 1}),
        (10, both_models, {"like_probability": 0.5}),
    ]
    rows = []
    for day, (num_tracks, models, overrides) in enumerate(runs, start=1):
        for track_id in [*IDS, *(f"t{n}" for n in range(num_tracks))]:
            base_row = {
                "track_id": track_id,
                "run_date": date(2025, 1, day),
                **_make_track_attributes(rng),
            }
            for model in models:
                tied_probability = rng.choice([*PROBABILITIES, float("nan")])
                probability = (
                    rng.choice([tied_probability, rng.random()]) if rows else 0.8
                )
                prediction = {"model_name": model, "like_probability": probability}
                rows.append(base_row | prediction | overrides)
    return rows


def fold_scores() -> list[dict]:
    return [
        {**row, "fold_no": index // 3 % min(row["run_date"].day, 5)}
        for index, row in enumerate(holdout_scores())
    ]


def write_parquet_file(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), path)


def write_table(
    data_dir: Path, table_name: str, rows: list[dict], files: int = 3
) -> str:
    """Write rows in random order as a multi-file Parquet table and return the data directory."""
    rows = random.Random(0).sample(rows, len(rows))
    for part in range(files):
        write_parquet_file(
            data_dir / f"{table_name}.parquet" / f"part-{part}.parquet",
            table_name,
            rows[part::files],
        )
    return str(data_dir)


def write_all(data_dir: Path, rows: int | None = None) -> str:
    """Write all tables, optionally limited to the first ``rows`` rows of each."""
    factories = (
        raw_tracks,
        track_updates,
        track_lines,
        track_features,
        holdout_scores,
        fold_scores,
    )
    for factory in factories:
        write_table(data_dir, factory.__name__, factory()[:rows])
    return str(data_dir)
