"""Tests for location normalization."""

from boardtrail.queries.market import regional_demand, unify_locations
from boardtrail.reports import places
from tests.support import collect_records, run_sql_statement, collect_sorted_tuples

POSTING_SCHEMA = "job_id int, company_slug string, title string, is_closed boolean, location array<string>, offices array<string>"

EXPECTED_LOCATIONS = {
    "Zürich, Switzerland": ("Zürich, Switzerland", "city", "on_site"),
    "\tzurich\u00a0": ("Zürich, Switzerland", "city", "on_site"),
    "ZÜRICH (Hybrid)": ("Zürich, Switzerland", "city", "hybrid"),
    "Baden, Aargau, Switzerland": ("Baden, Switzerland", "city", "on_site"),
    "baden, switzerland": ("Baden, Switzerland", "city", "on_site"),
    "Baden, Austria": ("Baden, Austria", "city", "on_site"),
    "Baden": ("Baden, Switzerland", "city", "on_site"),
    "Saint-Malo": ("Saint-Malo", "unknown", "on_site"),
    "switzerland": ("Switzerland", "country", "on_site"),
    "Remote - Switzerland": ("Remote, Switzerland", "remote", "remote"),
    "Austria (Remote)": ("Remote, Austria", "remote", "remote"),
    "Remote in EMEA": ("Remote, EMEA", "remote", "remote"),
    "emea": ("EMEA", "region", "on_site"),
    "Switzerland - Bern": ("Bern, Switzerland", "city", "on_site"),
    "Bern Office": ("Bern, Switzerland", "city", "on_site"),
    "remote": ("Remote, Anywhere", "remote", "remote"),
    "Hybrid": (None, "unknown", "hybrid"),
}


def test_resolves_location_variants_by_cross_reference(spark):
    rows = [
        (1, "a", None, False, [*EXPECTED_LOCATIONS, "", " "], None),
        (2, "a", None, False, None, ["Baden", None]),
    ]
    resolved_df = places.resolve_places(
        places.extract_place_mentions(spark.createDataFrame(rows, POSTING_SCHEMA))
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            resolved_df, "spelling", "place", "kind", "work_mode"
        )
    } == EXPECTED_LOCATIONS
    assert collect_sorted_tuples(
        resolved_df.filter("spelling = 'Baden'"), "as_location", "as_office"
    ) == [(1, 1)]


def test_marks_unresolved_locations_unknown_and_splits_lists(spark):
    raw_locations = [
        "EMEA",
        "Portugal",
        "Berlin, Munich, Hamburg",
        "Graz or Linz, Austria",
        "Graz, Austria",
    ]
    postings_df = spark.createDataFrame(
        [(1, "a", None, False, raw_locations, None)], POSTING_SCHEMA
    )
    assert collect_sorted_tuples(
        places.resolve_places(places.extract_place_mentions(postings_df)),
        "spelling",
        "place",
        "kind",
        "country",
    ) == [
        *(
            ("Berlin, Munich, Hamburg", name, "unknown", None)
            for name in ("Berlin", "Hamburg", "Munich")
        ),
        ("EMEA", "EMEA", "unknown", None),
        *(
            ("Graz or Linz, Austria", f"{name}, Austria", "city", "Austria")
            for name in ("Graz", "Linz")
        ),
        ("Graz, Austria", "Graz, Austria", "city", "Austria"),
        ("Portugal", "Portugal", "unknown", None),
    ]


def test_counts_each_posting_once_per_region(spark):
    rows = [
        (
            1,
            "a",
            "Data Engineer",
            False,
            ["Porto, Portugal", "porto", "Remote - Portugal", "Remote"],
            [],
        ),
        (2, "b", None, True, ["Porto", "Atlantis"], ["Graz, Austria"]),
    ]
    assert collect_sorted_tuples(
        places.compute_regional_demand(spark.createDataFrame(rows, POSTING_SCHEMA))
    ) == [
        ("(unknown)", 1, 0, 0, 1, 0.0),
        ("Anywhere", 1, 1, 1, 1, 1.0),
        ("Portugal", 2, 1, 1, 2, 0.5),
    ]


def test_resolves_and_consolidates_all_sample_locations(spark, sample_dir):
    rows = collect_records(unify_locations(spark, sample_dir))
    postings = run_sql_statement(sample_dir, "postings")
    raw_locations = {
        name
        for row in postings
        for name in (row["location"] or []) + (row["offices"] or [])
    }
    assert sorted(row["spelling"] for row in rows) == sorted(
        name for name in raw_locations if name and name.strip()
    )
    assert (
        all(row["place"] for row in rows)
        and len({row["place"] for row in rows}) < len(rows) / 2
    )
    location_countries = {
        row["country"] for row in rows if row["country"] and row["as_location"]
    }
    assert location_countries <= {
        row["region"] for row in collect_records(regional_demand(spark, sample_dir))
    }
