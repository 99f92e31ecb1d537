"""Why requests were scored or not, with dumps of every stage for inspection.

Dumps are off unless the session setting ``spark.rsvpcast.trace.dir`` names a shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpcast import schemas
from rsvpcast.ml import interest
from rsvpcast.operators import features as FT
from rsvpcast.operators import summaries as S
from rsvpcast.plans.consolidate import use_stored_summaries
from rsvpcast.plans.inputs import EventData
from rsvpcast.plans.requests import log_requests
from rsvpcast.plans.scoring import request_features
from rsvpcast.plans.store import Store
from rsvpcast.plans.training import Release, ensure_model, newest_release
from rsvpcast.sinks.files import debug_dump

TRACE_DIR_SETTING = "spark.rsvpcast.trace.dir"


def scoring_stages(data: EventData, release: Release) -> dict[str, DataFrame]:
    """The steps from requests to predictions, by the names of their dumps."""
    requests = data.requests
    pairs = FT.request_pairs(requests, data.as_of)
    creators = FT.creator_is_friend(pairs, data.edges)
    shares = FT.with_friend_summary(creators, data.edges, data.status, data.friend_counts)
    counts = S.merge_event_counts(S.request_event_counts(requests), data.user_event_counts)
    known = FT.with_event_counts(FT.with_user_history(FT.with_user_profile(shares, data.profiles), data.history), counts)
    features = request_features(data, requests, counts, release.mean_age)
    return {
        "test": log_requests(requests)[0],
        "events": log_requests(requests)[1],
        "user_event": pairs,
        "event_creator_is_friend": creators,
        "friend_attend_percentage": shares,
        "user_event_count": counts,
        "user_friend_event": FT.with_event_rsvp_counts(known, data.event_rsvps),
        "feature_set": features,
        "event_predictions": interest.predict_interest(interest.load_model(release.model), features, dt.datetime.now(dt.timezone.utc)),
    }


def request_outcomes(requests: DataFrame, users: DataFrame, triples: DataFrame) -> DataFrame:
    """For each request, whether its user is known, which RSVP kinds its event lacks, and so whether it is scored."""
    kinds = [kind for kind, _ in schemas.RSVP_KINDS]
    known = users.select("user_id", F.lit(1).alias("user_known"))
    answers = triples.filter(F.col("attend_type").isin(kinds)).groupBy("event_id").agg(F.collect_set("attend_type").alias("_kinds"))
    found = requests.join(known, "user_id", "left").join(answers, "event_id", "left").fillna(0, ["user_known"])
    missing = F.array_except(F.array(*map(F.lit, kinds)), F.coalesce("_kinds", F.array().cast("array<string>")))
    return found.select("topic_partition", "record_offset", "user_id", "event_id", "user_known", missing.alias("missing_kinds"),
                        ((F.col("user_known") == 1) & (F.size(missing) == 0)).cast("int").alias("scored"))


def trace_scoring_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tells for each pending request whether it is scored or what is missing; dumps the stages if that is switched on."""
    data, folder = EventData(spark, source_dir), spark.conf.get(TRACE_DIR_SETTING, None)
    if folder:
        store = Store.for_source(spark, source_dir)
        ensure_model(data, store)
        release = newest_release(spark, store)
        applied = use_stored_summaries(EventData(spark, source_dir), store, release.summaries)
        for stage, rows in scoring_stages(applied, release).items():
            debug_dump(rows, folder, stage)
    return request_outcomes(data.requests, data.latest_users, data.triples)
