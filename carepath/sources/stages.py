"""Stage tables: results kept between jobs, keyed by their inputs.

A stage is written once under the shared folder at a path keyed by the input
files (path, size, modification time), the stage's parameters and the library
code itself, so equal inputs reuse it and any change builds a new one.  This
is the hand-off between the extract jobs and the jobs that read the timeline.
"""

from __future__ import annotations

import hashlib
import json
import pathlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carepath.session import shared_dir


#: Parts of a table, such as fitted models' scores, that are built at the same time.
AT_ONCE = 3
#: Packages whose code makes the stages; a change elsewhere leaves stored ones valid.
STAGE_CODE = ("functions", "operators", "plans", "sources")


def _code_version() -> str:
    root = pathlib.Path(__file__).resolve().parent.parent
    digest = hashlib.sha256()
    for f in sorted(f for part in STAGE_CODE for f in (root / part).rglob("*.py")):
        digest.update(f.read_bytes())
    return digest.hexdigest()[:12]


CODE_VERSION = _code_version()


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of every input file's path, size and modification time (contents unread)."""
    files = (spark.read.format("binaryFile").load(paths)
             .select("path", "length", "modificationTime").orderBy("path").collect())
    text = "|".join(f"{r['path']}:{r['length']}:{r['modificationTime']}" for r in files)
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    try:
        spark.read.text(f"{path}/_SUCCESS").limit(1).collect()
        return True
    except Exception:
        return False


def stage(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame],
          params: dict | None = None, store: str | None = None) -> DataFrame:
    """Read stage ``name`` for these inputs and parameters, building it first if needed."""
    key = hashlib.sha256((input_fingerprint(spark, inputs) + json.dumps(params or {}, sort_keys=True)
                          + CODE_VERSION).encode()).hexdigest()[:20]
    path = f"{(store or shared_dir(spark)).rstrip('/')}/stages/{name}-{key}"
    if not committed(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stored_parts(spark: SparkSession, path: str, key: str, values: list, build: Callable[..., DataFrame],
                 schema: str, at_once: int = AT_ONCE) -> DataFrame:
    """One table of the parts that ``build`` makes for each of ``values``, with the value as column ``key``.

    Values are numbers, or texts that can name a folder.  Parts are built several at once.  Those already complete under ``path`` are kept as they are."""
    def make(value) -> None:
        part = f"{path}/{key}={value}"
        if not committed(spark, part):
            build(value).write.mode("overwrite").parquet(part)

    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(make, values))
    kind = "string" if values and isinstance(values[0], str) else "int"
    whole = T.StructType.fromDDL(f"{schema}, {key} {kind}")
    return spark.read.schema(whole).parquet(path) if values else spark.createDataFrame([], whole)
