"""Where jobs keep what they write.

Outputs and stream checkpoints live under the shared folder named by the
session's ``spark.checkpoint.dir``, so every executor sees them and a lost
executor or a restarted job finds them again. Only when the setting is unset
in a local session (tests, a laptop) is a fresh folder created and set.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Versioned so that a new layout never reads what an older one wrote.
STORE_FOLDER = "rsvpcast-store-v4"

# Summary table of the last scoring run: training rows plus requests of each user.
PUBLISHED_COUNTS = "published_user_event_count"


# Optional session setting naming the store's shared folder explicitly.
STORE_DIR_SETTING = "spark.rsvpcast.store.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder jobs keep their outputs and checkpoints in.

    In order: the session's ``spark.rsvpcast.store.dir``, its
    ``spark.checkpoint.dir`` (the cluster's shared folder; stable across
    restarts), or the context's checkpoint folder. Only a local session with
    none of them gets a fresh local folder. The context's checkpoint folder is
    set too when missing, so ``DataFrame.checkpoint()`` writes there.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(STORE_DIR_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None)
    folder = folder or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="rsvpcast-")
        spark.conf.set(STORE_DIR_SETTING, folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


class Store:
    """Named locations of one deployment's tables, checkpoints and models.

    ``root`` is a folder on shared storage. Inputs from different source folders
    get different stores, so jobs over different data never mix outputs.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "Store":
        # A path with a scheme (s3a://...) is absolute already.
        source = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
        digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
        return cls(f"{shared_dir(spark)}/{STORE_FOLDER}/{digest}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def counted(self, topic: str) -> str:
        return self.path("counted", topic)

    def rejects(self, topic: str) -> str:
        return self.path("rejects", topic)

    def checkpoint(self, name: str) -> str:
        return self.path("checkpoints", name)

    def summary(self, name: str) -> str:
        return self.path("summaries", name)

    def summary_versions(self) -> str:
        return self.path("summary-versions")

    def model(self, name: str = "interest_model") -> str:
        return self.path("models", name)

    def releases(self) -> str:
        return self.path("releases")

    def log(self, name: str) -> str:
        return self.path("logs", name)

    def jdbc_url(self, name: str = "bi") -> str:
        """Embedded Derby database inside the store, opened in-process (no server)."""
        return f"jdbc:derby:{self.path('jdbc', name)};create=true"
