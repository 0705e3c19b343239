"""Check the strict parsers against Python references on all short edge-case strings."""

import math
import re
from itertools import product

from tests.odd_tables import to_csv_record
from tracksieve.functions.parsing import parse_csv_fields
from tracksieve.operators.cleaning import cast_fields
from tracksieve.schema import NUMERIC_FIELDS
from tracksieve.session import create_small_dataframe


def generate_all_strings(spark, alphabet: str, max_length: int):
    char_tuples = (
        chars for n in range(max_length + 1) for chars in product(alphabet, repeat=n)
    )
    return create_small_dataframe(
        spark, (["".join(chars)] for chars in char_tuples), "text string"
    )


def reference_parse_int(text: str) -> int | None:
    return int(text) if re.fullmatch(r"\s*[+-]?\d+\s*", text) else None


def reference_parse_double(text: str) -> float | None:
    try:
        value = float(text)
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def reference_parse_csv_fields(record: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in record:
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char in '"\r\n' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare"
    return None if state == "quoted" else fields


def test_numeric_casts_match_reference(spark):
    strings_df = generate_all_strings(spark, "09.e+- d", 5)
    raw_df = strings_df.selectExpr(
        "text", *(f"text AS {name}" for name in NUMERIC_FIELDS)
    )
    for text, popularity, energy in cast_fields(raw_df)[
        "text", "popularity", "energy"
    ].collect():
        assert (popularity, energy) == (
            reference_parse_int(text),
            reference_parse_double(text),
        ), repr(text)


def test_csv_parsing_matches_reference(spark):
    for text, fields in (
        generate_all_strings(spark, 'a",\n', 7)
        .select("*", parse_csv_fields("text"))
        .collect()
    ):
        assert fields == reference_parse_csv_fields(text), repr(text)


def test_parses_large_record_without_truncation(spark):
    fields = ['say "hi",\n' * 50_000, "x" * 500_000, *map(str, range(50_000))]
    record_df = create_small_dataframe(spark, [[to_csv_record(fields)]], "text string")
    assert record_df.select(parse_csv_fields("text")).first()[0] == fields
