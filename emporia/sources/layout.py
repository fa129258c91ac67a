"""Where the tables of a lake live.

``LakeLayout`` is the folder tree of a lake on a shared file system::

    <root>/raw/<domain>/<table>/ingestion_date=<day>/part-*.parquet   bronze, appended
    <root>/staging/<domain>/<entity>/                                  silver, replaced
    <root>/curated/<domain>/<mart>/                                    gold Parquet
    <root>/curated/<domain>/csv/<mart>/                                gold CSV (one file)

``SnapshotFolder`` is a flat folder holding one Parquet table per feed, named after the
feed's table (``shop_orders.parquet``), each already holding every landed batch; it is
how bronze extracts are usually handed over for analysis.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from emporia.sources.feeds import Feed


#: How landed and silver tables are compressed.  Most of their bytes are random ids, which Spark's default leaves as they are.
CODEC = "zstd"


@dataclass(frozen=True)
class LakeLayout:
    root: str

    def bronze(self, feed: Feed) -> str:
        return f"{self.root}/raw/{feed.domain}/{feed.table}"

    def staging(self, feed: Feed) -> str:
        return f"{self.root}/staging/{feed.domain}/{feed.entity}"

    def curated(self, mart: str, domain: str = "ecommerce") -> str:
        return f"{self.root}/curated/{domain}/{mart}"

    def curated_csv(self, mart: str, domain: str = "ecommerce") -> str:
        return f"{self.root}/curated/{domain}/csv/{mart}"

    def table(self, name: str) -> str:
        """Location of a further managed table (history, current state, reports)."""
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        """Progress and state folder of a streaming job."""
        return f"{self.root}/checkpoints/{name}"


@dataclass(frozen=True)
class SnapshotFolder:
    folder: str

    def bronze(self, feed: Feed) -> str:
        return f"{self.folder}/{feed.table}.parquet"


def is_missing(error: AnalysisException) -> bool:
    """Whether a table could not be read because it does not exist or holds no file yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system the session can read."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(place)


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run, below the cluster's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is visible to every executor, so tables
    written there survive the loss of any executor.  Each call returns a fresh
    sub-folder, so nothing written by an earlier run is touched.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for lake work")
    return f"{base.rstrip('/')}/emporia/{purpose}-{uuid.uuid4().hex[:12]}"
