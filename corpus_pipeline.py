"""From raw documents to packed training sequences.

``run`` reads the ``documents`` table of a data folder, drops toxic documents,
exact copies and near copies, samples the rest towards a balanced mix and packs
it into sequences. Each stage's result is written as Parquet and read again, so a
stage starts from a stored table, whatever was lost before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.llm import stages
from quire.sources.tables import materialize, read_table

STAGES = [
    ("toxicity", stages.without_toxic),
    ("exact deduplication", stages.without_copies),
    ("near-duplicate join", stages.without_near_copies),
    ("mixing", stages.mixed),
    ("packing", stages.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
