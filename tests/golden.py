"""A hand-sized set of message logs (made up for the tests) with known features."""

import datetime as dt
import os

AS_OF = dt.datetime(2012, 11, 1)

LINES = {
    "topic_users": [
        "1,en_US,1990,male,2010-10-02T06:40:55.524Z,Toronto  Ontario,-240",
        "2,id_ID,None,female,2012-09-29T18:03:12.111Z,Medan  Indonesia,420",
        "3,xx_XX,1980,,None,,",
    ],
    "topic_user_friends": ["1,2", "1,3", "1,4", "1,2", "2,1", "3,"],
    "topic_events": [
        "10,2,2012-11-04T19:00:00.003Z,Toronto,ON,,Canada,43.7,-79.4,2,0,1",
        "11,9,TBD,,,,,,,,0,5",
        "12,1,2012-11-05T12:00:00.000Z,Toronto,ON,,Canada,43.7,-79.4,0,0,0",
    ],
    "topic_event_attendees": [
        "10,2,invited", "10,2,yes", "10,3,no", "10,4,maybe", "10,5,yes",
        "11,1,invited", "11,1,yes", "11,5,no", "11,5,maybe", "12,2,yes",
    ],
    "topic_train": [
        "1,10,1,2012-10-30 23:53:05.754000+00:00,1",
        "2,11,0,2012-10-30 10:00:00+00:00,0",
        "3,10,0,bad,0",
        "1,12,0,2012-10-31 09:00:00+00:00,1",
        "9,10,0,2012-10-31 09:00:00+00:00,0",
    ],
    "topic_requests": [
        "1,10,1,2012-10-30 23:53:05.754000+00:00,2,2012-11-04T19:00:00.003Z,Toronto,ON,,Canada,43.7,-79.4",
    ],
}
LOCALE = ["1\ten_US", "2\tid_ID"]


def write_tables(spark, folder: str, lines: dict | None = None, locale: list | None = None) -> str:
    lines = lines or LINES
    base = dt.datetime(2012, 10, 1)
    for table, values in lines.items():
        rows = [(0, i, base + dt.timedelta(minutes=i), None, v) for i, v in enumerate(values)]
        df = spark.createDataFrame(
            rows, "topic_partition int, record_offset bigint, arrived_at timestamp, record_key string, value string")
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{table}.parquet"))
    spark.createDataFrame([(x,) for x in (locale or LOCALE)], "line string").coalesce(1).write.mode(
        "overwrite").parquet(os.path.join(folder, "locale_lines.parquet"))
    return folder
