"""Property checks of decoding and latest-record selection against plain Python."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rsvpcast.functions.text import pack_common_words, split_fields
from rsvpcast.operators.decode import decode_topic
from rsvpcast.operators.latest import latest_users

FIELD = st.text(alphabet=st.sampled_from(list("ab|0 9é\t")), max_size=3)
LINE = st.lists(FIELD, min_size=0, max_size=14).map(lambda fs: ",".join(fs))
SCHEMA = "topic_partition int, record_offset bigint, arrived_at timestamp, record_key string, value string"


def python_pack(line: str) -> str:
    rest = line.split(",")[9:]
    while rest and rest[0] == "":
        rest = rest[1:]
    return "|".join(rest)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINE, min_size=1, max_size=20))
def test_pack_and_decode_match_python(spark, lines):
    df = spark.createDataFrame([(0, i, dt.datetime(2012, 1, 1), None, v) for i, v in enumerate(lines)], SCHEMA)
    packed = [r[0] for r in df.orderBy("record_offset").select(pack_common_words("value")).collect()]
    assert packed == [python_pack(v) for v in lines]
    decoded = decode_topic(df, "events").orderBy("record_offset").collect()
    want = [v for v in lines if len(v.split(",")) >= 9]
    assert [r["common_words"] for r in decoded] == [python_pack(v) for v in want]
    assert [r["event_id"] for r in decoded] == [v.split(",")[0] for v in want]
    sizes = [r[0] for r in df.orderBy("record_offset").select(split_fields("value")).collect()]
    assert [len(s) for s in sizes] == [len(v.split(",")) for v in lines]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["1", "2", " 1", "1 "]), st.integers(0, 3), FIELD), min_size=1, max_size=25))
def test_latest_user_matches_python(spark, msgs):
    base = dt.datetime(2012, 1, 1)
    rows = []
    for i, (uid, minute, loc) in enumerate(msgs):
        line = f"{uid},en_US,1990,male,2010-01-01T00:00:00.000Z,{loc.replace(',', '')},0"
        rows.append((0, i, base + dt.timedelta(minutes=minute), None, line))
    got = {r["user_id"]: r["location"] for r in latest_users(spark.createDataFrame(rows, SCHEMA)).collect()}
    best = {}
    for _, _, at, _, line in rows:
        key = line.split(",")[0]
        if key not in best or (at, line.encode()) > (best[key][0], best[key][1].encode()):
            best[key] = (at, line)
    assert got == {k: v.split(",")[5] for k, (_, v) in best.items()}


KEYS = st.one_of(st.none(), st.sampled_from(["hot", "a", "b", "", " "]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(KEYS, st.integers(0, 3)), min_size=0, max_size=40),
    st.lists(st.tuples(KEYS, st.integers(0, 3)), min_size=0, max_size=20),
    st.integers(1, 20),
)
def test_salted_join_equals_plain_join_for_any_rows(spark, left, right, target_rows):
    from rsvpcast.operators.skew import skew_safe_join

    l = spark.createDataFrame(left, "k string, x int")
    r = spark.createDataFrame(right, "rk string, y int")
    for how in ["inner", "left"]:
        salted = skew_safe_join(l, r, "k", "rk", how, target_rows=target_rows)
        plain = l.join(r, l.k == r.rk, how).drop("rk")
        key = lambda df: sorted((tuple(row) for row in df.select("k", "x", "y").collect()), key=repr)
        assert key(salted) == key(plain)
