"""A persistent current-state table, merged batch by batch.

Rows are spread over hash buckets of the url.  Layout under the table folder:

* ``state/<id>/bucket=<b>``  the current rows of bucket ``b`` as rewritten by one merge;
* ``seen/<id>/bucket=<b>``   (url, record_id) pairs that are counted already;
* ``manifest/<version>``     for each bucket the folders that are current, as JSON lines.

A merge reads and rewrites only the buckets that its batch touches.  Its
manifest appears last and in one step, so a merge that stops half-way leaves the
table as it was, and a second merge at the same time raises ``VersionConflict``.

Each merge adds the pairs that are new.  Once a bucket has ``SEEN_FOLDERS``
folders of them, the next merge writes them anew as one.  When buckets hold more
than ``BUCKET_URLS`` urls on average, the next merge deals all rows to twice as
many (or more).  So neither the files of a bucket nor the work of a task grows
with the number of earlier merges.  Folders are never changed or deleted:
earlier versions stay readable.
"""

import json
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.operators.current import STATE_COLUMNS, merge_current_state, new_record_pairs
from pantry.operators.versions import keyed
from pantry.sources.archive import VersionConflict
from pantry.sources.storage import last_version, publish

STATE_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType(), True),
        T.StructField("record_id", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampNTZType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("ingredients", T.StringType(), True),
        T.StructField("datePublished", T.DateType(), True),
        T.StructField("totalCookTime", T.DoubleType(), True),
        T.StructField("versions", T.LongType(), True),
    ]
)
PAIR_SCHEMA = "url string, record_id long"
ENTRY_SCHEMA = "bucket int, buckets int, state string, urls long, seen array<string>"
SEEN_FOLDERS = 8
BUCKET_URLS = 1_000_000


class CurrentStateTable:
    """Current-state recipe table keyed by url, with idempotent merges.

    ``buckets`` counts for a new table only; an existing one keeps its own.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        entries = self._entries(self.committed_version())
        self.buckets = entries[0].buckets if entries else int(buckets)

    def _manifest(self, version: int) -> str:
        return f"{self.path}/manifest/{version:012d}"

    def committed_version(self) -> int:
        """Highest committed merge number, 0 for an empty table."""
        return last_version(self.spark, self._manifest)

    def _entries(self, version: int) -> list[Row]:
        """One row for each bucket that holds any url."""
        return self.spark.read.schema(ENTRY_SCHEMA).json(self._manifest(version)).collect() if version else []

    def _generations(self, version: int) -> dict:
        """bucket -> folder of its rows after merge ``version``."""
        return {e.bucket: e.state for e in self._entries(version)}

    def _stored(self, schema, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _state(self, entries: list[Row]) -> DataFrame:
        return self._stored(STATE_SCHEMA, [f"{self.path}/state/{e.state}/bucket={e.bucket}" for e in entries])

    def _seen(self, entries: list[Row]) -> DataFrame:
        return self._stored(PAIR_SCHEMA, [f"{self.path}/seen/{s}/bucket={e.bucket}" for e in entries for s in e.seen])

    def read(self, version: int | None = None) -> DataFrame:
        return self._state(self._entries(self.committed_version() if version is None else version))

    def merge(self, batch: DataFrame) -> int:
        """Merge cleaned rows (with url and arrived_at); return the new version."""
        current = self.committed_version()
        entries = self._entries(current)
        self.buckets = entries[0].buckets if entries else self.buckets
        rows = keyed(batch).persist()
        try:
            return self._merge(rows, current, entries)
        finally:
            rows.unpersist()

    def _merge(self, rows: DataFrame, current: int, entries: list[Row]) -> int:
        buckets = self.buckets
        while sum(e.urls for e in entries) > buckets * BUCKET_URLS:
            buckets *= 2
        bucket = F.pmod(F.xxhash64("url"), F.lit(buckets)).cast("int")
        touched = {r.bucket for r in rows.select(bucket.alias("bucket")).distinct().collect()}
        if not touched:
            return current
        dealt_anew = buckets > self.buckets
        old = [e for e in entries if dealt_anew or e.bucket in touched]
        folded = [e for e in old if dealt_anew or len(e.seen) >= SEEN_FOLDERS]
        folder = uuid.uuid4().hex

        new_pairs = new_record_pairs(rows, self._seen(old)).withColumn("added", F.lit(True))
        pairs = new_pairs.unionByName(self._seen(folded).withColumn("added", F.lit(False)))
        seen = self._write(pairs, f"seen/{folder}", bucket)
        written = self._stored(f"{PAIR_SCHEMA}, added boolean", [f"{self.path}/seen/{folder}"])
        state = merge_current_state(self._state(old), rows, written.where("added").drop("added"))
        urls = self._write(state.select(*STATE_COLUMNS), f"state/{folder}", bucket)

        earlier = {e.bucket: e.seen for e in old if e not in folded}
        lines = [e.asDict() for e in entries if e not in old] + [
            {"bucket": b, "buckets": buckets, "state": folder, "urls": n, "seen": earlier.get(b, []) + [folder] * (b in seen)}
            for b, n in sorted(urls.items())
        ]
        if not publish(self.spark, "".join(json.dumps(e) + "\n" for e in lines), self._manifest(current + 1)):
            raise VersionConflict(f"another merge has committed version {current + 1}")
        self.buckets = buckets
        return current + 1

    def _write(self, rows: DataFrame, folder: str, bucket: Column) -> dict[int, int]:
        """Write rows by bucket, a large one in several tasks; returns how many each bucket has."""
        path = f"{self.path}/{folder}"
        rows.withColumn("bucket", bucket).hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(path)
        counts = self.spark.read.schema("bucket int").option("basePath", path).parquet(path).groupBy("bucket").count()
        return {r.bucket: r["count"] for r in counts.collect()}
