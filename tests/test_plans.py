"""The feature plan stays JVM-side: no Python UDFs and no cartesian products."""

import io
import contextlib

from rsvpcast.plans.features import build_training_features


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_feature_plan_has_no_python_or_cartesian(spark, small_dir):
    text = plan_text(build_training_features(spark, small_dir))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in text, bad
    assert "ReadSchema: struct<arrived_at:timestamp,value:string>" in text
