"""Tables that are kept up to date by key: each upsert rewrites only the parts that its keys fall in.

Rows are dealt to parts by a hash of their key.  An upsert reads the touched
parts, merges the new rows, writes the result to a new folder and then commits
a manifest, a small numbered file that names the folder of every part.  The
manifest is written aside and renamed, so readers see an upsert wholly or not
at all.  It also carries a mark of the caller's (a batch number, a day), from
which a restarted job sees what has been applied.

All of it lies in the table's folder and is reached through Hadoop's file
system interface, so that a job can go on with another driver on another machine.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.session import shuffle_partitions

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


class KeyedTable:
    """A table in ``folder`` with rows placed by ``key``.

    ``parts`` counts for a new table only; an existing one keeps its own.
    One job may write at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str = "id_code", parts: int | None = None):
        self.spark, self.folder, self.key = spark, folder.rstrip("/"), key
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()
        names = self._names("manifests")
        numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json")]
        if numbers:
            self._manifest = json.loads(self._text(f"manifests/{max(numbers)}.json"))
        else:
            self._manifest = {"number": 0, "mark": None, "parts": parts or shuffle_partitions(spark), "folders": {}}

    def _at(self, name: str):
        return self._path(f"{self.folder}/{name}")

    def _names(self, name: str) -> list[str]:
        place = self._at(name)
        return [s.getPath().getName() for s in self._files.listStatus(place)] if self._files.exists(place) else []

    def _text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _commit(self, manifest: dict) -> None:
        target = self._at(f"manifests/{manifest['number']}.json")
        aside = self._at(f"manifests/{uuid.uuid4().hex}.tmp")
        stream = self._files.create(aside)
        stream.write(json.dumps(manifest).encode())
        stream.close()
        if self._files.exists(target) or not self._files.rename(aside, target):
            raise RuntimeError(f"another job has written to {self.folder} in the meantime")

    @property
    def mark(self):
        """What the last upsert was marked with; None for a new table."""
        return self._manifest["mark"]

    @property
    def folders(self) -> dict[str, str]:
        """The folder of each part that has rows."""
        return dict(self._manifest["folders"])

    def read(self, parts: Sequence[int] | None = None) -> DataFrame | None:
        """The table, or some parts of it; None where there are no rows.

        What was read stays valid until the second upsert after it.
        """
        chosen = [f for p, f in self.folders.items() if parts is None or int(p) in parts]
        return self.spark.read.parquet(*[f"{self.folder}/{f}" for f in chosen]) if chosen else None

    def upsert(self, batch: DataFrame, merge: Merge, mark) -> None:
        """Replace the parts that keys of ``batch`` fall in by ``merge(their rows or None, batch)``.

        ``merge`` returns all rows to keep, with keys of either side.  An empty batch moves only the mark.
        """
        old = self._manifest
        place = F.pmod(F.xxhash64(self.key), F.lit(old["parts"])).cast("int")
        touched = [r[0] for r in batch.select(place.alias("part")).distinct().collect()]  # no more than there are parts
        new = old | {"number": old["number"] + 1, "mark": mark, "folders": self.folders}
        if touched:
            version = f"{new['number']}-{uuid.uuid4().hex[:12]}"
            merged = merge(self.read(touched), batch).withColumn("_part", place)
            merged.repartition("_part").write.partitionBy("_part").parquet(f"{self.folder}/{version}")
            written = set(self._names(version))
            for part in touched:
                new["folders"].pop(str(part), None)
                if f"_part={part}" in written:
                    new["folders"][str(part)] = f"{version}/_part={part}"
                    self._made.add(f"{version}/_part={part}")
        self._commit(new)
        self._manifest = new
        for unused in self._made - {*old["folders"].values(), *new["folders"].values()}:
            self._files.delete(self._at(unused), True)
            self._made.discard(unused)
