"""Tests for column expressions against hand-computed expected values."""

import hashlib
import html
import time
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnotnull

from boardtrail.functions.documents import exact_field, parse_json_object
from boardtrail.functions.html import decode_entities, html_to_text
from boardtrail.functions.instants import (
    format_instant,
    parse_instant,
    utc_date,
    utc_hour,
)
from boardtrail.functions.postings import job_role, normalize_title, split_locations
from boardtrail.functions.strings import count_words
from boardtrail.operators.staging import explode_jobs, stage_sightings
from tests.support import make_raw_df, job, collect_records, make_snapshot


def evaluate(spark, expression, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return [
        row["result"] for row in collect_records(df.select(expression.alias("result")))
    ]


def assert_maps(spark, expression, cases: dict):
    assert dict(zip(cases, evaluate(spark, expression, cases), strict=True)) == cases


def test_html_is_converted_to_plain_text(spark):
    cases = {
        "<p>Hello world</p>": "Hello world\n\n",
        "&amp;lt;p&amp;gt;Hi&amp;lt;/p&amp;gt;": "Hi\n\n",
        "<ul><li>SQL</li><li class=x>Go</li></ul>": "\n- SQL\n- Go\n\n",
        "a<SCRIPT>x\n</p></script >b<!-- c -->d": "a b d",
        "a<script>b": "ab",
        "a<br/>b<br class=x>c<hr>d": "a\nbc\nd",
        "<tr><td>a</td><td>b</td></tr></table>": "a b\n\n",
        "1 &lt; 2 and 3 &gt; 2": "1 2",
        "1 &amp;amp;lt; 2": "1 < 2",
        "<b>1</b> < 2 < 3": "1 < 2 < 3",
        "&euro;5 &#8217; &AMP;": "&euro;5 &#8217; &AMP;",
        "a\u200bb\u00a0\vc": "ab c",
        "\u2003a\u3000": "a",
        "a<lié>b": "a\n- b",
        "$1 \\ <li>$2": "$1 \\\n- $2",
        "": "",
        None: None,
    }
    assert_maps(spark, html_to_text("value"), cases)


def test_unclosed_tags_take_linear_time(spark):
    # Synthetic 500 KB pages that would take minutes to process with regex backtracking.
    pages = [
        tag_prefix * (500_000 // len(tag_prefix))
        for tag_prefix in ("<!--", "<script ", "<li ", "<hr ", "<")
    ]
    start_time = time.monotonic()
    assert evaluate(spark, html_to_text("value"), pages) == [
        page.strip() for page in pages
    ]
    assert time.monotonic() - start_time < 20


def test_decode_entities_removes_one_escaping_layer_by_default(spark):
    cases = {
        "&amp;lt;": "&lt;",
        "&amp;nbsp;&nbsp;&deg;": "&nbsp; °",
        "&LT;": "&LT;",
        "lt;&&;&": "lt;&&;&",
    }
    assert_maps(spark, decode_entities("value"), cases)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["&", "<", ">", "amp;", "&lt;", "&nbsp;", "é"])).map(
            "".join
        ),
        min_size=50,
    )
)
def test_decode_entities_reverses_html_escape(spark, texts):
    escaped = [html.escape(html.escape(text)) for text in texts]
    assert evaluate(spark, decode_entities("value", layers=2), escaped) == texts


def test_word_count_includes_leading_and_trailing_empty_tokens(spark):
    cases = {"Hello world\n\n": 3, "\n- SQL\n- Go\n\n": 6, "a\vb": 1, "": 1, None: None}
    assert_maps(spark, count_words("value"), cases)


def test_locations_split_on_pipes_and_semicolons(spark):
    cases = {
        " Oslo | Riga ;Bern\u00a0": ["Oslo", "Riga", "Bern"],
        "Porto, Portugal": ["Porto, Portugal"],
        "Oslo; ;Oslo|": ["Oslo", "", "Oslo", ""],
        "": [""],
        None: None,
    }
    assert_maps(spark, split_locations("value"), cases)


def test_title_matching_normalizes_only_ascii_case_and_whitespace(spark):
    assert_maps(
        spark,
        normalize_title("value"),
        {" Senior\tÚČETNÍ  X ": "senior ÚČetnÍ x", None: None},
    )
    role_cases = {
        "Big DATA\n Engineering": "data_engineering",
        "Data Engineer / Analytics Engineer": "analytics_engineering",
        "Data\u00a0Engineer": None,
    }
    assert_maps(spark, job_role("value"), role_cases)


BASELINE_POSTING = {
    "location": "Oslo; Riga",
    "departments": ("Data", "BI"),
    "offices": (),
    "content": "a b",
}


def hashes(spark, overrides):
    jobs = [job(1, **BASELINE_POSTING | override) for override in overrides]
    sightings_df = stage_sightings(
        explode_jobs(
            make_raw_df(spark, "board_snapshots", [make_snapshot(1, "acme", jobs)])
        )
    )
    return [row["content_hash"] for row in collect_records(sightings_df)]


def test_content_hash_ignores_formatting_and_metadata_changes(spark):
    ignored_changes = [
        {},
        {"location": "Riga|Oslo"},
        {"departments": ("BI", None, "Data")},
        {"offices": None},
        *(
            {"content": f"a{whitespace}b"}
            for whitespace in ("\n", "\t", "\r", "\f", "  ", "\n\n")
        ),
        {"content": "\u00a0 a\n\t b "},
        {
            "id": 2,
            "updated_at": "2025-03-04T00:00:00Z",
            "company_name": "x",
            "employment": "y",
            "language": "z",
        },
    ]
    expected = hashlib.md5(
        b"Data Engineer||a b||Oslo,Riga||BI,Data||||https://boards.example/1"
    ).hexdigest()
    assert set(hashes(spark, ignored_changes)) == {expected}


def test_content_hash_detects_content_changes(spark):
    changes = [
        {},
        {"title": "Data Engineer "},
        {"content": "a B"},
        {"content": "a\vb"},
        {"content": "a b\n"},
        {"location": "Oslo; Riga; Oslo"},
        {"offices": ("Oslo",)},
        {"absolute_url": None},
    ]
    assert len(set(hashes(spark, changes))) == len(changes)


def test_parse_instant_accepts_only_iso_8601_strings(spark):
    cases = {
        "2025-03-09T02:30:00.000001-05:00": datetime(2025, 3, 9, 7, 30, 0, 1, UTC),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        "2025-03-09T02:30+01": datetime(2025, 3, 9, 1, 30, tzinfo=UTC),
        "2025-03-09": datetime(2025, 3, 9, tzinfo=UTC),
    } | dict.fromkeys(
        [
            "2025",
            "10:30",
            "now",
            "2025-02-30T00:00:00Z",
            "0000-00-00T00:00:00Z",
            "",
            None,
        ]
    )
    assert_maps(spark, parse_instant("value"), cases)


@pytest.mark.parametrize(
    ("convert", "expected"),
    [
        (utc_date, date(2025, 3, 9)),
        (utc_hour, datetime(2025, 3, 9, 2, tzinfo=UTC)),
        (format_instant, "2025-03-09T02:10:00.25+00:00"),
    ],
)
def test_timestamp_conversions_use_utc(spark, convert, expected):
    assert_maps(
        spark,
        convert(parse_instant("value")),
        {"2025-03-08T21:10:00.25-05:00": expected},
    )


def test_parse_json_object_accepts_only_a_single_valid_object(spark):
    valid_inputs = [" {}\n", '{"a": 1, "a": 2}']
    invalid_inputs = [
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a":',
        "[{}]",
        "null",
        "",
        None,
    ]
    expression = isnotnull(parse_json_object("value"))
    assert_maps(
        spark,
        expression,
        dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False),
    )


def test_exact_field_does_not_coerce_types(spark):
    cases = {'{"id": 7}': 7} | dict.fromkeys(
        ['{"id": "7"}', '{"id": 7.5}', '{"id": true}', '{"id": null}', "{}"]
    )
    assert_maps(spark, exact_field(parse_json_object("value"), "$.id", "bigint"), cases)
