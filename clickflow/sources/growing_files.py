"""Read collector files that are still written to and later renamed, only what is new in them each time.

A file is known by its content, not its name: by its first line and by the
bytes before the place up to which it was loaded.  What was loaded of a file is
claimed by one file only, so files that begin alike keep all their lines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes compared before the place where reading goes on, and bytes that one task reads.
WINDOW, RANGE = 4096, 64 << 20
#: Names of files that are still open end like this; a last line without an end is left for later there.
OPEN = (".part", ".tmp")

PROGRESS = "day_dir string, file_name string, first_line string, loaded long, before string"
FILES = f"{PROGRESS}, path string, start long"


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


class LogFile:
    """Byte ranges of a file in any store that pyarrow reaches."""

    def __init__(self, path: str):
        store, name = pyarrow.fs.FileSystem.from_uri(path)
        self.data = store.open_input_file(name)
        self.size = self.data.size()

    def line_end(self, at: int) -> int:
        """The place after the first line end from ``at`` on, or the size of the file."""
        while at < self.size:
            block = self.data.read_at(min(WINDOW, self.size - at), at)
            found = block.find(b"\n")
            if found >= 0:
                return at + found + 1
            at += len(block)
        return self.size

    def last_line_end(self) -> int:
        """The place after the last line end, 0 without one."""
        at = self.size
        while at:
            start = max(0, at - WINDOW)
            found = self.data.read_at(at - start, start).rfind(b"\n")
            if found >= 0:
                return start + found + 1
            at = start
        return 0

    def before(self, at: int) -> str:
        """A hash of the bytes before ``at``."""
        start = max(0, at - WINDOW)
        return digest(self.data.read_at(at - start, start))


def listed_files(spark: SparkSession, root: str) -> DataFrame:
    """``day_dir, file_name, path, first_line, loaded, before`` as they will be once each file below ``root`` is read."""

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path in batch["path"]:
                file, (day_dir, name) = LogFile(path), path.rsplit("/", 2)[1:]
                end = file.last_line_end() if name.endswith(OPEN) else file.size
                if end:
                    first = file.line_end(0)
                    rows.append((day_dir, name, digest(file.data.read_at(first, 0)), end, file.before(end), path, 0))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in FILES.split(", ")])

    paths = spark.read.format("binaryFile").load(f"{root}/*/*").select("path")  # names only, no content
    return paths.repartition(spark.sparkContext.defaultParallelism, "path").mapInPandas(described, FILES)


def unread_files(files: DataFrame, progress: DataFrame) -> DataFrame:
    """The files of :func:`listed_files` that have something new, with the ``start`` of it."""

    def matched(group: pd.DataFrame) -> pd.DataFrame:
        known = group[group["path"].isna()].sort_values("loaded", ascending=False)
        files = group[group["path"].notna()].copy()
        free = {k: LogFile(path) for k, path in files["path"].items()}
        for entry in known.itertuples():
            fits = [k for k, f in free.items() if f.size >= entry.loaded and f.before(entry.loaded) == entry.before]
            if fits:
                # of equal files, the one that kept its name
                same = [k for k in fits if files.at[k, "file_name"].startswith(entry.file_name.removesuffix(".part").removesuffix(".tmp"))]
                files.loc[(same or fits)[0], "start"] = entry.loaded
                del free[(same or fits)[0]]
        return files[files["start"] < files["loaded"]]

    alike = files.unionByName(progress.select("day_dir", "file_name", "first_line", "loaded", "before"), allowMissingColumns=True)
    return alike.groupBy("day_dir", "first_line").applyInPandas(matched, FILES)


def unread_lines(files: DataFrame) -> DataFrame:
    """``day_dir, file_name, raw`` of each line from ``start`` to ``loaded`` of the files."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                file = LogFile(row.path)
                # a line belongs to the range in which it starts
                start = row.start if row.at == row.start else file.line_end(row.at - 1)
                end = row.loaded if row.at + RANGE >= row.loaded else file.line_end(row.at + RANGE - 1)
                if start < end:
                    text = file.data.read_at(end - start, start).decode("utf-8", "replace").removesuffix("\n")
                    yield pd.DataFrame({"day_dir": row.day_dir, "file_name": row.file_name, "raw": text.split("\n")})

    ranges = files.select("*", F.explode(F.sequence("start", F.col("loaded") - 1, F.lit(RANGE))).alias("at"))
    ranges = ranges.repartition(files.sparkSession.sparkContext.defaultParallelism, "path", "at")
    return ranges.mapInPandas(read, "day_dir string, file_name string, raw string")
