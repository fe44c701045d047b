"""Tests for column expressions on synthetic edge-case strings."""

import random
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    size,
    struct,
    transform,
    when,
)

from jobloom.functions import json_text, links, pay, text, times
from tests.samples import LEVER_URL_PREFIX, make_search_result_html


@pytest.fixture
def apply(frame):
    """Return a helper that maps each input string to the result of a column expression."""

    def evaluate(expression, texts):
        input_df = frame("text string", *((value,) for value in texts))
        return dict(input_df.select("text", expression(col("text"))).collect())

    return evaluate


def random_texts(alphabet, count=400):
    rng = random.Random(7)
    return ["".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(count)]


def test_clean_html(apply):
    cases = {
        None: "",
        "<p>One</p>\n<b>two</b> ": "One two",
        "a   b\tc": "a b c",
        "<a\nhref='x'>spans lines": "<a href='x'>spans lines",
        "<a\rb>return": "return",
        "3 < 5 and > 2": "3 2",
        "R&amp;D <script>x = 1</script>": "R&amp;D x = 1",
    }
    assert apply(text.clean_html, cases) == cases


def test_cleaning_and_tokenization_match_reference_regexes(apply):
    def reference_tokenize(html):
        clean_text = re.sub(r"\s+", " ", re.sub("<.*?>", " ", html)).strip()
        sentences = [
            sentence
            for sentence in re.split(r"[.!?]+ ", clean_text)
            if sentence.strip()
        ]
        return [re.findall(r"[^\W_]+", sentence.lower()) for sentence in sentences]

    def tokenize(html):
        return transform(text.split_sentences(text.clean_html(html)), text.lower_words)

    texts = random_texts("<<>\n   ..!?aÉ7-検🚀")
    assert apply(tokenize, texts) == {html: reference_tokenize(html) for html in texts}


def test_long_runs_of_markup_characters_take_linear_time(apply):
    def count_sentences(html):
        return size(text.split_sentences(text.clean_html(html)))

    assert set(apply(count_sentences, ["<" * 500_000, "." * 500_000]).values()) == {1}


def test_parse_published(apply):
    cases = {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00.25Z": datetime(2025, 3, 9, 2, 30, 0, 250_000),
        "2025-03-09T02:30:00.123456789+05:30": datetime(2025, 3, 8, 21, 0, 0, 123_456),
        "2025-03-09T23:45:00-00:30": datetime(2025, 3, 10, 0, 15),
        "1741487400123": datetime(2025, 3, 9, 2, 30, 0, 123_000),
        "0": datetime(1970, 1, 1),
    }
    invalid_inputs = [
        None,
        "",
        "2025-02-30",
        "2025-03-09Z",
        "2025-03-09 02:30:00",
        "2025-3-9",
        "-5",
    ]
    invalid_inputs += [
        "2025-03-09T24:00:00",
        "2025-03-09T02:30",
        "2025-03-09\n",
        "9" * 14,
        "9" * 18,
    ]
    cases |= dict.fromkeys(invalid_inputs)
    assert apply(times.parse_published, cases) == cases


def test_parse_json_strict_requires_exactly_one_value_matching_the_schema(apply):
    def parse_int_array(body):
        return json_text.get_parsed_value(
            json_text.parse_json_strict(body, "ARRAY<INT>")
        )

    cases = {" [1,\n2] ": [1, 2], "[]": []}
    cases |= dict.fromkeys(
        [None, "", "[1", "[1] x", "[1],[2]", "[1]]}", "{}", "null", "['1']"]
    )
    cases |= dict.fromkeys(
        ['[1]],"x":[1', '[1],"x":1', "[1]} junk", '[1]],"closed":true} junk']
    )
    assert apply(parse_int_array, cases) == cases


def test_escaped_json_literals_round_trip_unchanged(apply):
    def round_trip(value):
        document = json_text.escape_literals(concat(lit('{"a": '), value, lit("}")))
        return json_text.unescape_literals(from_json(document, "a string")["a"])

    cases = {value: value for value in ["12345678.50", "1e3", "-0", "7", "true"]}
    cases |= {
        '"at 1.50, or [2.50]"': "at 1.50, or [2.50]",
        '{"min": 1.10, "max": [2E1, "{x}"]}': '{"min":1.10,"max":[2E1,"{x}"]}',
        r'"{\"b\": 1.0}"': '{"b": 1.0}',
    }
    assert apply(round_trip, cases) == cases


def test_result_hrefs(apply):
    cases = {
        None: [],
        '<a href="outside">'
        + make_search_result_html("one")
        + make_search_result_html(""): ["one", ""],
        '<article data-testid="ad"><a href="ad"></a></article>': [],
        '<article class="wide" data-testid="result">\n<abbr href="no"></article>': [
            None
        ],
        '<article data-testid="result"><a id="1"><a x-href="no" href="&lt;"></article>': [
            "&lt;"
        ],
        make_search_result_html("one")
        + '<article data-testid="result"><a href="cut off">': ["one"],
    }
    assert apply(links.result_hrefs, cases) == cases


def test_extract_board_slug(apply):
    cases = {
        f"{LEVER_URL_PREFIX}/Acme/j/1": "Acme",
        f"{LEVER_URL_PREFIX}/acme?src=web": "acme?src=web",
        f"{LEVER_URL_PREFIX}.org/acme": "acme",
    }
    cases |= dict.fromkeys(
        [
            None,
            LEVER_URL_PREFIX,
            f"{LEVER_URL_PREFIX}/",
            f"{LEVER_URL_PREFIX}//acme",
            f"{LEVER_URL_PREFIX.upper()}/acme",
        ]
    )
    assert (
        apply(lambda href: links.extract_board_slug(href, lit(LEVER_URL_PREFIX)), cases)
        == cases
    )


def test_extract_and_parse_pay_range(apply):
    def parse_pay(clean_text):
        range_text = pay.extract_pay_range(clean_text)
        return when(range_text != "", struct(*pay.parse_pay_range(range_text)))

    cases = {
        "$300 for books, $90,500 - $1,200,000.": ("$", 90_500, 1_200_000, "year"),
        "€64.1k–€70K, later $1 - $2": ("€", 64_100, 70_000, "year"),
        "£25.50 to £20/hr": ("£", 25.5, 20, "hour"),
        "$20-$25 per hour": ("$", 20, 25, "hour"),
    }
    cases |= dict.fromkeys(["$90k", "$90k - €100k", "$90k  - $100k", "$90k - 100k"])
    assert apply(parse_pay, cases) == cases


def test_stated_pay(apply):
    cases = {"120000": 120_000} | dict.fromkeys(
        ["$120K", "1234567890", "-5", "", "12\n"], -1
    )
    assert apply(pay.stated_pay, cases) == cases
