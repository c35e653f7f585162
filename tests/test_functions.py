"""Unit tests for parsing, scoring and distribution functions. The malformed inputs are synthetic."""

import ast
import math
import random
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import struct

from shelfscore.functions import distributions, games, parsing
from shelfscore.functions.list_literals import parse_list_literal, to_list_literal
from shelfscore.functions.shapiro_wilk import shapiro_wilk
from tests import brute_force
from tests.helpers import evaluate

SPECIAL_CHARACTERS = "ab '\"\\,[]\n\r\t\0\x7f\x85é\u2028\ufeff🎲\U000e0001nux0"


def assert_cases(spark, function, cases: dict, data_type: str = "string") -> None:
    assert dict(zip(cases, evaluate(spark, function, list(cases), data_type))) == cases


def test_number_parsing(spark):
    invalid_inputs = [
        "",
        ".",
        "e3",
        "1e",
        "1,250",
        "$4.99",
        "3d",
        "3f",
        "nan",
        "Infinity",
        "0x10",
        "1e999",
        "1\n",
        "١",
        None,
    ]
    assert_cases(
        spark,
        parsing.number,
        {"-.5": -0.5, "+5.": 5.0, "1.499E1": 14.99, **dict.fromkeys(invalid_inputs)},
    )


def test_integer_parsing_is_exact_across_bigint_range(spark):
    mantissas = [
        "0",
        "-0.00",
        "12.50",
        "+120",
        "0.001",
        "007",
        "9007199254740993.0",
        "1.00000000000000000000000000001",
    ]
    mantissas += [
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "9.223372036854775807",
    ]
    exponents = ["", "e0", "e1", "E-1", "e+3", "e18", "e-400", "e400"]
    cases = {}
    for text in (
        mantissa + exponent for mantissa in mantissas for exponent in exponents
    ):
        value = Decimal(text)
        cases[text] = (
            int(value) if value == int(value) and -(2**63) <= value < 2**63 else None
        )
    assert_cases(
        spark,
        parsing.whole_number,
        {**cases, "": None, "x": None, None: None, "1e99999999999": None},
    )


def test_store_date_parsing(spark):
    valid_inputs = [
        "5 Mar, 2023",
        "05 MAR, 2023",
        " mar 5, 2023 ",
        "2023-3-5",
        "2023-03-05",
    ]
    invalid_inputs = ["31 Apr, 2023", "29 Feb, 2023", "0000-01-01"]
    invalid_inputs += ["5 March, 2023", "5 Mar 2023", "5 Foo, 2023", "Mar 2025", ""]
    assert_cases(
        spark,
        parsing.store_date,
        {
            **dict.fromkeys(valid_inputs, date(2023, 3, 5)),
            **dict.fromkeys(invalid_inputs),
        },
    )


def test_json_parsing_rejects_malformed_documents_but_tolerates_field_type_mismatches(
    spark,
):
    cases = {
        ' {"a":{"n":1}}\n': {"a": (1,)},
        '{"a":{"n":"x"},"b":{"n":2}}': {"a": (None,), "b": (2,)},
        **dict.fromkeys(
            ['{"a":{"n":1}} x', '{"a":{"n":1}', '{"a":{}},{"b":{}}', "{'a':{}}"]
        ),
        **dict.fromkeys(['{"a":{"s":tru,"n":1}}', '[{"a":{}}]', ""]),
    }
    assert_cases(
        spark,
        lambda text: parsing.parse_json_document(text, "map<string, struct<n: int>>"),
        cases,
    )


def test_list_literal_round_trip_matches_python(spark):
    rng = random.Random(1)
    lists = [
        [
            "".join(rng.choices(SPECIAL_CHARACTERS, k=rng.randrange(6)))
            for _ in range(rng.randrange(4))
        ]
        for _ in range(500)
    ]
    serialized = evaluate(spark, to_list_literal, lists, "array<string>")
    assert [ast.literal_eval(text) for text in serialized] == lists
    assert (
        evaluate(
            spark,
            parse_list_literal,
            [*serialized, *map(repr, lists), *map(ascii, lists)],
        )
        == lists * 3
    )


def test_list_literal_edge_cases(spark):
    invalid_inputs = [
        "['a'",
        "['a]",
        "['a',,]",
        "[,]",
        "['a'] x",
        "('a',)",
        "[1]",
        "[None]",
        "[['a']]",
        "['a\nb']",
        "",
        None,
    ]
    invalid_inputs += [r"['\x4']", r"['C:\Users']"]
    long_list = ["\\'"] * 20_000
    cases = {
        " [ 'a' ,\n\"b\" , ] ": ["a", "b"],
        r"['\101\q\\n\a']": ["A\\q\\n\a"],
        repr(long_list): long_list,
    }
    cases["['a' \"b\", 'c''d']"] = ["ab", "cd"]
    assert_cases(spark, parse_list_literal, {**cases, **dict.fromkeys(invalid_inputs)})


def test_wilson_score(spark):
    counts = [[3, 0], [10_000, 500], [0, 7], [0, 0], [-1, 200], [5, None], [0, -1]]
    scores = evaluate(
        spark,
        lambda pair: games.wilson_score(pair[0], pair[1]),
        counts,
        "array<bigint>",
    )
    assert scores == [
        pytest.approx(0.438494, abs=1e-6),
        pytest.approx(0.948139, abs=1e-6),
        0.0,
        None,
        None,
        None,
        None,
    ]


def test_wilson_score_converges_to_rating_ratio_from_below(spark):
    counts = [[3 * 10**power, 10**power] for power in range(12)]
    scores = evaluate(
        spark,
        lambda pair: games.wilson_score(pair[0], pair[1]),
        counts,
        "array<bigint>",
    )
    assert scores == sorted(scores) and 0 < scores[0] and 0.7499 < scores[-1] < 0.75


def test_price_group_upper_bounds_are_inclusive(spark):
    cases = {
        0.0: "Free",
        0.01: "<$10",
        10.0: "<$10",
        10.01: "$10-30",
        30.0: "$10-30",
        30.5: ">$30",
        math.nan: None,
    }
    assert_cases(spark, games.price_group, cases, "double")


def test_owner_range_parsing(spark):
    max_bigint = 2**63 - 1
    cases = {
        "0 .. 20,000": (None, 20_000, None, False),
        "0 .. 20000": (0, 20_000, 10_000, True),
        "-7 .. 0": (-7, 0, -4, True),
        f"{max_bigint} .. {max_bigint}": (max_bigint, max_bigint, max_bigint, True),
        "junk": (None, None, None, True),
    }
    assert_cases(
        spark, lambda owners: struct(*games.parse_owner_range(owners).values()), cases
    )


def test_normal_cdf(spark):
    points = [-1e200, *np.linspace(-9, 9, 181).tolist(), 1e200]
    expected = [math.erfc(-z / math.sqrt(2)) / 2 for z in points]
    assert evaluate(spark, distributions.normal_cdf, points, "double") == pytest.approx(
        expected, abs=1e-14
    )


@pytest.mark.parametrize("within_dof", [1, 2, 7.3, 500, 19_000, 21_000, 300_000])
@pytest.mark.parametrize("between_dof", [1, 2, 4, 301])
def test_f_tail(spark, between_dof, within_dof):
    for f_stat in (0.01, 0.9, 1.0, 1.2, 3.5, 40.0):
        expected = brute_force.f_p_value(f_stat, between_dof, within_dof)
        assert distributions.f_tail(f_stat, between_dof, within_dof) == pytest.approx(
            expected, rel=1e-7, abs=1e-300
        )


def test_t_distribution_converges_to_normal_for_large_dof():
    for t in (0.1, 1.0, 1.96, 8.0):
        assert distributions.f_tail(t * t, 1, 3e12) == pytest.approx(
            math.erfc(t / math.sqrt(2)), rel=1e-8, abs=0
        )
    assert distributions.t_critical(0.95, 3e12) == pytest.approx(1.959963984540054)
    assert distributions.f_tail(1400.0, 1, 3e12) == 0.0


def test_shapiro_wilk_on_original_paper_example():
    weights = np.array(
        [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236], dtype=float
    )
    assert shapiro_wilk(weights) == pytest.approx((0.7888, 0.0067), abs=1e-4)


@pytest.mark.parametrize("size", [3, 4, 5, 8, 11, 12, 300])
def test_shapiro_wilk_p_values_are_uniform_for_normal_samples(size):
    p_values = [
        shapiro_wilk(sample)[1]
        for sample in np.random.default_rng(size).normal(size=(2000, size))
    ]
    assert np.quantile(p_values, [0.05, 0.25, 0.5, 0.75]) == pytest.approx(
        [0.05, 0.25, 0.5, 0.75], abs=0.05
    )
