"""Training-corpus pipeline: toxic documents go, then near-duplicates, then documents with
benchmark items; what is left is packed into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantflow.llm.decontamination import drop_contaminated
from grantflow.llm.packing import pack_documents
from grantflow.llm.shingle_join import drop_near_duplicates
from grantflow.llm.tables import Workspace
from grantflow.llm.toxicity import drop_toxic

# Each stage takes (spark, docs, snapshot folder). All but the last return the columns of
# the documents table; each one's result is stored before the next one reads it.
STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of training sequences made from the snapshot's documents."""
    space = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        done = space.save(stage(spark, docs, sf_dir), f"stage-{number}")
        space.drop(docs)
        docs = done
    return docs
