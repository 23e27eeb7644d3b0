"""A bulk indexing endpoint backed by a shared folder, for dry runs without a search engine."""

import json
import sys
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyarrow import NativeFile, fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Pickle by value: the endpoint runs in Python workers that may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FolderIndex:
    """Stores documents by id in an existing folder, rejecting any that lack a `required` field.

    Each request writes one file with a timestamped name. The latest write for each id wins.
    """

    folder: str
    required: tuple[str, ...] = ()

    def __call__(self, body: bytes) -> Mapping[str, Any]:
        lines = body.decode().split("\n")[:-1]
        results = []
        with create_file(
            self.folder, f"{time.time_ns()}-{uuid.uuid4().hex}.json"
        ) as file:
            for action, document in zip(lines[::2], lines[1::2], strict=True):
                doc_id, fields = json.loads(action)["index"]["_id"], json.loads(
                    document
                )
                if missing := [
                    name for name in self.required if fields.get(name) is None
                ]:
                    results.append(
                        {"_id": doc_id, "status": 400, "error": {"missing": missing}}
                    )
                else:
                    file.write(
                        f"{json.dumps({'id': doc_id, 'document': document})}\n".encode()
                    )
                    results.append({"_id": doc_id, "status": 200})
        return {
            "errors": any("error" in result for result in results),
            "items": [{"index": result} for result in results],
        }

    def documents(self, spark: SparkSession) -> DataFrame:
        """Return the latest `document` for each `id`, ignoring lines truncated by failed tasks."""
        entries = spark.read.json(self.folder, "id string, document string").dropna()
        latest = F.max_by("document", "_metadata.file_name")
        return entries.groupBy("id").agg(latest.alias("document"))


def create_file(folder: str, path: str) -> NativeFile:
    """Open a file for writing from a Python worker, under a fully qualified `folder`."""
    file_system, target = prepare_path(folder, path)
    return file_system.open_output_stream(target, compression=None, buffer_size=2**16)


def prepare_path(folder: str, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve `path` under `folder` for a Python worker and create its parent folders."""
    if folder.startswith("file:"):
        file_system = fs.LocalFileSystem()
        root = folder.removeprefix("file:")
    else:
        file_system, root = fs.FileSystem.from_uri(folder)
    target = f"{root}/{path}"
    file_system.create_dir(target.rpartition("/")[0])
    return file_system, target
