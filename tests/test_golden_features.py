"""The 33 features of a hand-sized case, checked value by value."""

import tempfile

import pytest

from rsvpcast import schemas
from rsvpcast.operators import features as FT
from rsvpcast.plans.features import training_feature_rows
from rsvpcast.plans.inputs import EventData
from tests.golden import AS_OF, write_tables

# label, then features 1-33 in vector order, per (user, event)
EXPECTED = {
    ("1", "10"): [1, 1, 1, 22, -240, 2, 3, 5, 2, 1, 1, 0, 0, 1, 1, 1, 1, 1,
                  100 / 3, 100 / 3, 100 / 3, 100 / 3, 3, 11, 7, 19, 1, 2, 1, 1, 32, 8, 1, 1],
    ("2", "11"): [0, 2, 0, 27, 420, 0, 1, 0, 1, 1, 2, 0, 0, 0, 1, 1, 0, 0,
                  100, 100, 0, 0, 0, 0, 0, 0, 1, 1, 1, 1, 0, 0, 0, 1],
    ("3", "10"): [0, 0, -1, 32, 0, 0, 0, 0, 1, 0, 0, 1, 0, 0, 0, 0, 0, 0,
                  0, 0, 0, 0, 3, 11, 7, 19, 1, 2, 1, 1, 32, 8, 0, 0],
}


@pytest.fixture(scope="module")
def golden_dir(spark):
    return write_tables(spark, tempfile.mkdtemp(prefix="golden-"))


def test_golden_features(spark, golden_dir):
    data = EventData(spark, golden_dir, as_of=AS_OF)
    rows = training_feature_rows(data)
    table = FT.impute_age_from(rows, FT.mean_age(rows)).collect()
    got = {(r["user_id"], r["event_id"]): [r[schemas.LABEL_COLUMN]] + [r[c] for c in schemas.FEATURE_COLUMNS]
           for r in table}
    assert set(got) == set(EXPECTED)
    for key, want in EXPECTED.items():
        assert got[key] == pytest.approx(want), (key, list(zip(["label"] + schemas.FEATURE_COLUMNS, got[key], want)))


def test_golden_intermediates(spark, golden_dir):
    data = EventData(spark, golden_dir, as_of=AS_OF)
    assert {tuple(r) for r in data.friend_counts.collect()} == {("1", 3), ("2", 1)}
    assert {tuple(r) for r in data.city_levels.collect()} == {("Toronto", 32)}
    assert {tuple(r) for r in data.country_levels.collect()} == {("Canada", 8)}
    words = {r["event_id"]: r["common_words"] for r in data.latest_events.collect()}
    assert words["11"] == "0|5"
    assert FT.mean_age(training_feature_rows(data)).first()["mean_age"] == pytest.approx(27.0)


def test_zero_filled_event_counts_keep_incomplete_events(spark, golden_dir):
    from rsvpcast.operators.summaries import event_rsvp_pivot

    data = EventData(spark, golden_dir, as_of=AS_OF)
    pairs = data.train_rows.select("user_id", "event_id")
    strict = FT.with_event_rsvp_counts(pairs, data.event_rsvps)
    partial = event_rsvp_pivot(data.triples, require_all_types=False)
    loose = FT.with_event_rsvp_counts(pairs, partial, require_all_types=False)
    assert {(r["user_id"], r["event_id"]) for r in strict.collect()} == {("1", "10"), ("2", "11"), ("3", "10"), ("9", "10")}
    kept = {(r["user_id"], r["event_id"]): (r["event_invited_user_count"], r["event_attended_user_count"])
            for r in loose.collect()}
    assert kept[("1", "12")] == (0, 1) and len(kept) == 5
    assert event_rsvp_pivot(data.triples).count() == 2 and partial.count() == 3
