"""Parquet tables that change in single steps.

Rows live in data folders that are never changed once they count. A small file
per version lists the data folders that make up the table; readers take the
highest version. A job writes its rows first and its version file last, so a
stop at any point leaves the table as it was. Notes on what was loaded are
part of the version, so they can't disagree with the rows.

One job at a time may write a table; a second one that commits the same version fails.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanlens.session import has_data_files, path_exists, write_marker
from loanlens.sources.files import SchemaConflict, same_shape


class VersionTaken(RuntimeError):
    """Another job changed the table in the meantime."""


@dataclass(frozen=True)
class Version:
    number: int
    folders: tuple[str, ...]
    schema: StructType
    notes: tuple[str, ...]


class StoredTable:
    """A table at ``path``, made of ``data-*`` folders and ``_versions/*.json``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._versions = f"{self.path}/_versions"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def _names(self, folder: str) -> list[str]:
        if not path_exists(self.spark, folder):
            return []
        fs, hadoop_path = self._fs(folder)
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def current(self) -> Version | None:
        """The version that readers see, or None before the first one."""
        numbers = [int(name[:-5]) for name in self._names(self._versions) if name.endswith(".json") and name[:-5].isdigit()]
        if not numbers:
            return None
        fs, file = self._fs(f"{self._versions}/{max(numbers):09d}.json")
        stream = fs.open(file)
        try:
            found = json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
        return Version(max(numbers), tuple(found["folders"]), StructType.fromJson(found["schema"]), tuple(found["notes"]))

    def read(self) -> DataFrame:
        """All rows of the current version."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no stored table at {self.path}")
        if not version.folders:
            return self.spark.createDataFrame([], version.schema)
        return self.spark.read.schema(version.schema).parquet(*[f"{self.path}/{folder}" for folder in version.folders])

    def stage(self, df: DataFrame) -> str:
        """Write rows to a new data folder that doesn't count yet; returns its name."""
        folder = f"data-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}")
        return folder

    def commit(self, base: Version | None, folders: tuple[str, ...], schema: StructType, note: str | None = None) -> None:
        """Make the listed folders the table's content, if ``base`` is still its current version."""
        number = base.number + 1 if base else 1
        notes = (base.notes if base else ()) + ((note,) if note else ())
        text = json.dumps({"folders": list(folders), "schema": schema.jsonValue(), "notes": list(notes)})
        draft, final = f"{self._versions}/.{uuid.uuid4().hex}", f"{self._versions}/{number:09d}.json"
        write_marker(self.spark, draft, text)
        fs, target = self._fs(final)
        if fs.exists(target) or not fs.rename(self._fs(draft)[1], target):
            raise VersionTaken(f"version {number} of {self.path} exists already")

    def append(self, df: DataFrame, note: str | None = None) -> None:
        """Add rows. Columns and types must be those of the table."""
        base = self.current()
        if base is None and has_data_files(self.spark, self.path):
            raise SchemaConflict(f"{self.path} holds plain files; a stored table needs a folder of its own")
        if base and not same_shape(base.schema, df.schema):
            raise SchemaConflict(f"{self.path} holds {base.schema.simpleString()}; new rows have {df.schema.simpleString()}")
        folder = self.stage(df)
        self.commit(base, (*(base.folders if base else ()), folder), base.schema if base else _nullable(df.schema), note)

    def replace(self, df: DataFrame, note: str | None = None) -> None:
        """Put these rows in place of all others; ``df`` may read the table itself."""
        base = self.current()
        self.commit(base, (self.stage(df),), _nullable(df.schema), note)

    def file_sizes(self) -> list[int]:
        """Bytes of each data file that readers see."""
        sizes = []
        for folder in self.current().folders:
            fs, hadoop_path = self._fs(f"{self.path}/{folder}")
            found = fs.listStatus(hadoop_path)
            sizes += [status.getLen() for status in found if not status.getPath().getName().startswith(("_", "."))]
        return sizes

    def compact(self, folders: int = 50) -> bool:
        """Join all data folders into one once there are more than ``folders``."""
        base = self.current()
        if base is None or len(base.folders) <= folders:
            return False
        self.replace(self.read().hint("rebalance"))
        return True

    def clear_old(self) -> None:
        """Empty every data folder that the current version doesn't list.

        Afterwards no file holds a row that the table no longer has. Nobody may
        be reading an older version.
        """
        version = self.current()
        for name in self._names(self.path):
            folder = f"{self.path}/{name}"
            if name.startswith("data-") and name not in version.folders and not path_exists(self.spark, f"{folder}/_cleared"):
                self.spark.createDataFrame([], version.schema).write.mode("overwrite").parquet(folder)
                write_marker(self.spark, f"{folder}/_cleared")


def _nullable(schema: StructType) -> StructType:
    """The schema as Parquet files give it back."""
    fields = schema.jsonValue()
    for field in fields["fields"]:
        field["nullable"] = True
    return StructType.fromJson(fields)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Rows at ``path``, a stored table or a plain Parquet folder."""
    if path_exists(spark, f"{path.rstrip('/')}/_versions"):
        return StoredTable(spark, path).read()
    return spark.read.parquet(path)
