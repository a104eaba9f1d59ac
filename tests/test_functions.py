"""Test the column functions on edge-case strings."""

import unicodedata
from itertools import product

import pytest
from pyspark.sql.functions import col, expr

from gesso.functions.hashing import fingerprint
from gesso.functions.lists import item_count, item_keys, items, sorted_list_sql, tag_set
from gesso.functions.literals import sql_string
from gesso.functions.names import clean_name, fold_name, name_key
from gesso.functions.numbers import (
    is_number,
    known_year,
    positional_year,
    whole_number,
    written_year,
)


def apply(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


CASES = {
    name_key: {
        "Émile ROY": "emile roy",
        "E\u0301mile": "emile",
        " Ő ": " o ",
        "ЁЖ": "еж",
        "ΟΔΌΣ": "οδοσ",
        "οδός": "οδοσ",
        "İz": "iz",
        "Nguyễn": "nguyen",
        "北斎 🎨": "北斎 🎨",
        "": "",
        None: None,
    },
    clean_name: {
        "roy, emile": "emile roy",
        "roy,emile": "emile roy",
        "a, b, c": "a, b, c",
        "  a   b ": "a b",
        " , ": "",
    },
    items: {
        " a , b,,c d ": ["a", "b", "", "c d"],
        "a, ,\tb": ["a", "", "\tb"],
        "": [""],
        ",": ["", ""],
        None: None,
    },
    item_keys: {"É, e ,f": ["e", "f"], None: None},
    item_count: {"": 1, "a,b": 2, ",,": 3, None: None},
    tag_set: {
        "[River, river,, café ,Cafe]": ["cafe", "café", "river"],
        "[]": [],
        None: None,
    },
    written_year: {
        "c. 1590": 1590,
        "1961-1969": 1961,
        "12345": 1234,
        "0000": 0,
        "XIX": None,
        "١٩٠٠": None,
    },
    known_year: {"0000": None, "0005": 5},
    positional_year: {
        "c. 1590": 1590,
        "c.1590": None,
        "1590s": 1590,
        "1590 or so": None,
        "in 159": None,
    },
    whole_number: {
        "1881": 1881,
        " 1881.0 ": 1881,
        "+1.5": 2,
        "-2.5": -3,
        "1.4999999999999999999999999999999999999999": 1,
        "0" * 50 + "7": 7,
        "2147483647.4": 2147483647,
        "2147483647.5": None,
        "9" * 50: None,
        "0": None,
        "0.4": None,
        "": None,
        "c. 1881": None,
        "1e3": None,
        "1.": None,
        ".5": None,
        "1\n": None,
        "\t1": None,
        "1.5x": None,
    },
    is_number: {" -0.0 ": True, "9" * 50: True, "": False, "1\n": False, "n/a": False},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_function_handles_edge_case_strings(spark, function):
    assert (
        dict(zip(CASES[function], apply(spark, function, CASES[function])))
        == CASES[function]
    )


def test_fold_name_is_consistent_across_nfd_and_lowercase_forms():
    for letter in filter(
        str.isalpha, map(chr, [*range(0x41, 0x530), *range(0x1E00, 0x2000)])
    ):
        if letter.isupper() or letter.islower():
            assert (
                fold_name(letter)
                == fold_name(unicodedata.normalize("NFD", letter))
                == fold_name(letter.lower())
            )


def test_sorted_list_uses_collation_order_and_deduplicates_spellings(spark):
    arrays = [
        ["zen", "Émigré", "Emile", "", "ZEN", "a-b", "a b"],
        [""],
        [],
        ["Łódź", "Lodz", "łodz"],
    ]
    actual = apply(
        spark, lambda _: expr(sorted_list_sql("value")), arrays, "array<string>"
    )
    assert actual == [", a b, a-b, Émigré, Emile, ZEN", "", None, "Lodz, Łódź"]


def test_fingerprint_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    triples = list(product([None, "", "a", "ab", "b", "A"], repeat=3))
    df = spark.createDataFrame(triples * 2, "x string, y string, z string")
    assert df.select(*fingerprint(*df.columns)).distinct().count() == len(triples)


def test_sql_string_round_trips_through_parser(spark):
    text = 'it\'s \\n \\u0041 \\% ${env:HOME} "🎨"\n'
    assert spark.sql(f"SELECT {sql_string(text)}").first()[0] == text
