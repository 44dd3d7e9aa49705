import csv
import io

import pytest
from pyspark.sql import functions as F

from facetry.errors import ConfigError
from facetry.functions import arrays, csv_text, links, locations, text
from tests.support import make_df


@pytest.fixture
def apply(spark):
    def apply_to_values(column_fn, values, data_type="string"):
        df = make_df(spark, f"x {data_type}", [[value] for value in values])
        return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]

    return apply_to_values


def test_default_label_changes_only_underscores_and_first_character(apply):
    names = ["gen_measurement", "_bin", "BioSample_ID", "é", ""]
    assert apply(text.default_label, names) == [
        "Gen measurement",
        " bin",
        "BioSample ID",
        "É",
        "",
    ]


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (
            "double",
            [0.0, -1.5, 1e7, 1e10, 1.25e15, 1e16, 1e-4, 2.5e-5, 1e300, float("inf")],
        ),
        ("boolean", [True, False]),
        ("bigint", [-(2**63), 0, 2020]),
    ],
)
def test_as_text_matches_python_str(spark, apply, kind, values):
    data_type = make_df(spark, f"x {kind}", []).schema["x"].dataType
    actual = apply(lambda x: text.as_text(x, data_type), [*values, None], kind)
    assert actual == [*map(str, values), None]


def test_as_number_parses_only_finite_ascii_decimals(spark, apply):
    valid_cases = {".5": 0.5, " 08 ": 8.0, "1e1": 10.0, "-3.": -3.0}
    invalid_inputs = [
        "NaN",
        "8/4",
        "0,5",
        "",
        ".",
        "1e999",
        "1d",
        "\t1",
        "1\n",
        "٣",
        None,
    ]
    string_type = make_df(spark, "x string", []).schema["x"].dataType
    actual = apply(
        lambda x: text.as_number(x, string_type), [*valid_cases, *invalid_inputs]
    )
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_digest_distinguishes_null_from_empty(apply):
    inputs = [None, [], [None], [""], ["a", None], [None, "a"]]
    digests = apply(text.digest, inputs, "array<string>")
    assert len(set(map(bytes, digests))) == 6


def test_parse_location_is_anchored_at_start(apply):
    expected = {
        "chr1:5-90:+": ("chr1", 5, 90, "+"),
        "chr1:5-90:-": ("chr1", 5, 90, "-"),
        "chr1:5-90": ("chr1", 5, 90, None),
        " a:090-5- and more": (" a", 90, 5, "-"),
        "a:1-5:1": ("a", 1, 5, None),
        "x:a:1-5": None,
        ":1-5": None,
        "a:1-9223372036854775808": None,
        None: None,
    }
    assert apply(locations.parse_location, expected) == list(expected.values())


@pytest.mark.parametrize("opening", ["(?P<", "(?<"])
def test_location_pattern_accepts_named_groups_in_any_order(apply, opening):
    pattern = r"@start>\d+)\.\.@end>\d+) (on) @region>\w+)".replace("@", opening)
    actual = apply(
        lambda x: locations.parse_location(x, pattern), ["3..9 on X", "X:3-9"]
    )
    assert actual == [("X", 3, 9, None), None]


@pytest.mark.parametrize("pattern", ["(?P<region>.+)", "(unclosed"])
def test_invalid_location_pattern_raises_config_error(spark, pattern):
    with pytest.raises(ConfigError):
        locations.parse_location(F.lit(""), pattern)


def test_feature_bin_at_level_and_scheme_boundaries(apply):
    expected = {
        (1, 2**17): 585,
        (2**17 + 1, 2**17 + 1): 586,
        (2**17, 2**17 + 1): 73,
        (1, 2**29): 0,
        (2**29 + 1, 2**29 + 1): 9362 + 4096,
        (1, 2**32): 4681,
        (1, 2**32 + 1): None,
        (0, 5): None,
        (6, 5): None,
    }
    actual = apply(
        lambda x: locations.feature_bin(x[0], x[1]), expected, "array<bigint>"
    )
    assert actual == list(expected.values())


def test_fill_url_substitutes_values_literally(apply):
    actual = apply(lambda x: links.fill_url(F.lit("u/{}?q={}"), x), ["$1 {}", "", None])
    assert actual == ["u/$1 {}?q=$1 {}", "u/?q=", None]


@pytest.mark.parametrize("delimiter", [";", "|", ".", "\\E", ", ", "[a]"])
def test_array_links_does_not_treat_delimiter_as_regex(apply, delimiter):
    delimited_value = delimiter.join(["x", "", "y", ""])
    (actual,) = apply(
        lambda x: links.array_links(F.lit("u/{}"), x, F.lit(delimiter)),
        [delimited_value],
    )
    assert actual == [(1, "x", "u/x"), (3, "y", "u/y")]


def test_labelled_link_splits_on_first_pipe(apply):
    *actual, null_result = apply(links.labelled_link, ["a|b|c", "a", "|b", "", None])
    assert actual == [
        ("a", "b|c", True),
        ("a", None, False),
        ("", "b", False),
        ("", None, False),
    ]
    assert null_result is None


def test_repeats_returns_duplicates_after_first_occurrence(apply):
    actual = apply(
        arrays.repeats, [["b", "a", "b", None, None, "b"], ["a"], None], "array<string>"
    )
    assert actual == [["b", "b"], [], []]


def test_csv_text_round_trip(apply):
    records = [
        ["a,b", 'say "x"', "l1\r\nl2", " pad ", "\\"],
        ["", "007"],
        ['"', "x" * 200_000],
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    (actual,) = apply(
        lambda x: F.transform(csv_text.split_csv_records(x), csv_text.csv_fields),
        [f"\n{buffer.getvalue()}\r\n"],
    )
    assert actual == [[field or None for field in record] for record in records]
