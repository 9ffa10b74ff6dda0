"""Commits: small files that say which written tables are current.

A job writes new folders first and then one commit that names them.  Readers
follow the latest commit, so tables change together or not at all, and folders
of a job that stopped half-way are never read.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from valora.session import list_dir


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop_path, hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed(spark: SparkSession, root: str) -> dict[str, dict]:
    """All commits under a folder by name, in order of their names."""
    path, fs = _file_system(spark, root)
    found = {}
    for name in sorted(n for n in list_dir(spark, f"{root}/commits") if n.endswith(".json")):
        stream = fs.open(path(f"{root}/commits/{name}"))
        try:
            found[name.removesuffix(".json")] = json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
        finally:
            stream.close()
    return found


def commit(spark: SparkSession, root: str, name: str, content: dict) -> None:
    """Adds a commit; an error if another job has made one of that name."""
    path, fs = _file_system(spark, root)
    written, final = path(f"{root}/commits/.{name}-{uuid.uuid4().hex}"), path(f"{root}/commits/{name}.json")
    stream = fs.create(written, False)
    try:
        stream.write(bytearray(json.dumps(content, sort_keys=True).encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(final) or not fs.rename(written, final):
        raise RuntimeError(f"{final} was committed by another job")
