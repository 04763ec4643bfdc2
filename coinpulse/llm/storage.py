"""Reading corpus tables and cutting lineage through the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from coinpulse.session import checkpoint_root
from coinpulse.sources.tables import table_path


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that later
    passes neither repeat the work nor depend on an executor that may be lost.

    Spark deletes the shuffle files of earlier steps once its driver has collected the
    plans that made them as garbage, by default every half hour.  Jobs of many steps would
    fill the disks until then, so it is asked to do so here."""
    root = checkpoint_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(root)
    kept = df.checkpoint()
    df.sparkSession.sparkContext._jvm.System.gc()
    return kept


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def slices(texts: pd.Series, size: int = 2_000_000) -> Iterator[pd.Series]:
    """Consecutive parts of ``texts`` of about ``size`` characters, whole texts each, so that
    what is derived from a part stays small however long the texts are."""
    part = texts.str.len().fillna(0).cumsum() // size
    for _, texts_of_part in texts.groupby(part.to_numpy(), sort=False):
        yield texts_of_part
