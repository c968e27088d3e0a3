"""Distributed file listing for directory trees of any size.

Spark's built-in listing collects results on the driver, skips names starting with ``_`` or ``.`` and returns no row for
an empty file. Storefronts choose their own file names, and empty uploads must be reported.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import reduce

from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parcelvoice.session import (
    configure_session,
    create_small_df,
    repartition_fixed,
    materialize,
)
from parcelvoice.sources import files
from parcelvoice.sources.tasks import file_system, flat_map

FOLDERS_PER_WALK = 32


def list_files(
    spark: SparkSession, root: str, folders_per_walk: int = FOLDERS_PER_WALK
) -> DataFrame:
    """List all files under ``root`` with relative ``file_path``, ``size_bytes``, ``modified_at`` and full ``location``.

    Each breadth-first walk lists up to ``folders_per_walk`` folders inside a task. Folders discovered but not yet listed
    are repartitioned for the next iteration, so a small tree takes one job and a large one uses the whole cluster.
    """
    root = files.qualify_path(configure_session(spark), root)

    def walk(start_folder: str) -> Iterator[tuple]:
        filesystem, root_path = file_system(root)
        queue = deque([start_folder])
        for _ in range(folders_per_walk):
            if not queue:
                return
            folder = queue.popleft()
            for entry in filesystem.get_file_info(
                fs.FileSelector(files.join(root_path, folder))
            ):
                if entry.type == fs.FileType.Directory:
                    queue.append(f"{folder}{entry.base_name}/")
                elif entry.is_file:
                    yield folder + entry.base_name, entry.size, entry.mtime_ns and entry.mtime_ns // 1000
        yield from ((folder, None, None) for folder in queue)

    file_dfs = []
    folders_df = create_small_df(spark, [[""]], "file_path string")
    while folders_df is not None:
        observation = Observation()
        entries_df = flat_map(
            folders_df,
            walk,
            "file_path string, size_bytes long, modified_at timestamp_ntz",
        )
        entries_df = materialize(
            entries_df.observe(
                observation, F.count_if(F.isnull("size_bytes")).alias("folders")
            ),
            "listing",
        )
        file_dfs.append(entries_df.filter("size_bytes IS NOT NULL"))
        folders_df = (
            repartition_fixed(
                entries_df.filter("size_bytes IS NULL").select("file_path")
            )
            if observation.get["folders"]
            else None
        )
    return reduce(DataFrame.union, file_dfs).withColumn(
        "location", F.concat(F.lit(files.join(root, "")), "file_path")
    )
