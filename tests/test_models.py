"""Interest model and clustering acceptance checks on the smallest input folder."""

import math

import pytest

from rsvpcast.ml import clustering as C
from rsvpcast.plans import clustering
from rsvpcast.plans.features import build_training_features


def test_cluster_predictions_are_nearest_centres(spark, small_dir):
    centres = {r["cluster"]: r["center"] for r in clustering.cluster_centers(spark, small_dir).collect()}
    sizes = {r["cluster"]: r["events"] for r in clustering.cluster_centers(spark, small_dir).collect()}
    vectors = {r["event_id"]: r["words"] for r in clustering.event_word_vectors_frame(spark, small_dir).collect()}
    preds = {r["event_id"]: r["prediction"] for r in clustering.cluster_events(spark, small_dir).collect()}
    assert set(preds) == set(vectors)
    assert sum(sizes.values()) == len(vectors)
    for eid, p in preds.items():
        d = [sum((a - b) ** 2 for a, b in zip(vectors[eid], centres[c])) for c in sorted(centres)]
        assert d[p] <= min(d) + 1e-6


def test_sample_size_within_bounds(spark, small_dir):
    n = clustering.event_word_vectors_frame(spark, small_dir).count()
    k = clustering.sample_event_vectors(spark, small_dir).count()
    slack = 4 * math.sqrt(0.09 * n) + 1
    assert 0.1 * n - slack <= k <= 0.1 * n + slack


def test_elbow_cost_matches_fixed_centre_cost(spark, small_dir):
    vectors = clustering.event_word_vectors_frame(spark, small_dir)
    model = C.fit_kmeans(vectors, 3, 7)
    cost = C.clustering_cost(vectors, C.centres_of(model)).first()["cost"]
    brute = 0.0
    cs = C.centres_of(model)
    for r in vectors.collect():
        brute += min(sum((a - b) ** 2 for a, b in zip(r["words"], c)) for c in cs)
    assert cost == pytest.approx(brute)
    assert C.model_cost(model, vectors) == pytest.approx(brute)
    elbow = {r["k"]: r["cost"] for r in C.kmeans_elbow(vectors, [2, 3], concurrent_fits=2).collect()}
    assert set(elbow) == {2, 3} and all(v >= 0 for v in elbow.values())


def test_one_pass_gives_the_costs_of_all_fits(spark):
    passes = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            passes.add(batch.num_rows)
            yield batch

    rows = [(f"e{i}", [float(i % 9), float(i % 5 * 3)]) for i in range(90)]
    vectors = spark.createDataFrame(rows, "event_id string, words array<double>").repartition(3)
    models = [C.fit_kmeans(vectors, k, 7) for k in (2, 3, 5)]
    costs = C.model_costs(models, vectors.mapInArrow(counted, vectors.schema))
    assert passes.value == 90
    for model, cost in zip(models, costs):
        assert cost == pytest.approx(C.clustering_cost(vectors, C.centres_of(model)).first()["cost"])
    assert C.model_costs(models, vectors.limit(0)) == [0.0] * 3


def test_elbow_over_one_distinct_vector(spark):
    vectors = spark.createDataFrame([(str(i), [1.0, 2.0]) for i in range(50)], "event_id string, words array<double>")
    assert [r["cost"] for r in C.kmeans_elbow(vectors, [2, 5], fraction=0.5).collect()] == [0.0, 0.0]


def test_more_clusters_than_distinct_vectors(spark):
    rows = [(f"e{i}", [float(i % 20 * (j % 7) + j % 3) for j in range(101)]) for i in range(60)]
    vectors = spark.createDataFrame(rows, "event_id string, words array<double>")
    distinct = len({tuple(words) for _, words in rows})
    model = C.fit_kmeans(vectors, 35, 1)
    assert distinct < 35 and C.model_cost(model, vectors) == pytest.approx(0, abs=1e-6)
    assert C.kmeans_elbow(vectors, [21, 36], fraction=1.0).count() == 2


def test_cluster_profiles_match_their_members(spark, small_dir):
    from collections import Counter, defaultdict

    from rsvpcast.plans.inputs import EventData

    data = EventData(spark, small_dir)
    member = {r["event_id"]: r["prediction"] for r in clustering.cluster_events(spark, small_dir).collect()}
    places, rsvps = defaultdict(Counter), Counter()
    for r in data.latest_events.collect():
        if r["event_id"] in member:
            places[member[r["event_id"]], "city"][r["city"]] += bool(r["city"].strip())
            places[member[r["event_id"]], "country"][r["country"]] += bool(r["country"].strip())
    for r in data.triples.collect():
        if r["event_id"] in member:
            rsvps[member[r["event_id"]]] += 1

    def top(cluster, kind):
        found = [(-n, value) for value, n in places[cluster, kind].items() if n]
        return min(found)[1] if found else None

    rows = clustering.event_cluster_profiles(spark, small_dir).collect()
    sizes = Counter(member.values())
    assert len(rows) == len({r["cluster"] for r in rows}) >= len(sizes)
    for r in rows:
        c = r["cluster"]
        assert (r["events"], r["top_city"], r["top_country"], r["rsvps"]) == (sizes[c], top(c, "city"), top(c, "country"), rsvps[c])
