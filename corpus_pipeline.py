"""Preparing a text corpus for training, stage by stage.

Each stage takes (spark, documents, data folder) and returns what it keeps.
Its result is written before the next stage reads it, so a stage is done
once and survives the loss of machines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabspark.llm import packing, passages, quality, secret_scan, simhash
from cabspark.llm.words import read_corpus
from cabspark.operators.lineage import cut_lineage

STAGES = [
    ("quality classifier", quality.drop_poor_documents),
    ("near-duplicates", simhash.keep_one_per_group),
    ("repeated passages", passages.cut_repeated_passages),
    ("secrets", secret_scan.redact_secrets),
    ("packing", packing.pack_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed windows."""
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
