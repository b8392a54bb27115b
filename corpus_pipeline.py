"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``. Every stage returns an empty table for empty input.
Every stage processes each text whole, using up to about 60 times its size in task memory.

Run it as ``spark-submit corpus_pipeline.py DATA OUTPUT`` to write the sequences as Parquet.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gradeloom.llm.exact_dedup import drop_exact_duplicates
from gradeloom.llm.jaccard_join import drop_near_duplicates
from gradeloom.llm.packing import assemble_sequences, pack_by_hilbert_curve
from gradeloom.llm.quality import STANDARD, drop_rejected
from gradeloom.llm.queries import (
    PACKING_TOKENIZER,
    read_documents,
    get_tokenizer_path,
    with_checksums,
)
from gradeloom.llm.substring_dedup import remove_duplicate_passages
from gradeloom.llm.tables import materialize
from gradeloom.session import build_session
from gradeloom.workspace import create_scratch_folder, short_lived_scratch

SEQUENCE_LENGTH = 1024


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return drop_rejected(docs, STANDARD)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping each group's smallest id and all texts without words."""
    return drop_near_duplicates(docs, threshold=0.75, width=5)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages and drop any documents left empty as a result.

    ``n_chars`` is recomputed; it is null for a null text.
    """
    deduplicated = remove_duplicate_passages(docs, window=35)
    if "n_chars" not in deduplicated.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments of 1,024-token sequences. Null texts are treated as empty."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    return with_checksums(
        pack_by_hilbert_curve(docs, tokenizer_path, SEQUENCE_LENGTH, end_id=0)
    )


STAGES = [
    ("quality_rules", keep_good),
    ("exact_dedup", keep_one_copy),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, materialising to Parquet between them."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        scratch_dir = create_scratch_folder(spark)
        with short_lived_scratch():
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
    return STAGES[-1][1](spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline in the active Spark session or a new one, and write its sequences."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument("data", help="the folder with documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    segments = run(SparkSession.getActiveSession() or build_session(), args.data)
    assemble_sequences(segments, SEQUENCE_LENGTH).write.parquet(args.output)


if __name__ == "__main__":
    main()
