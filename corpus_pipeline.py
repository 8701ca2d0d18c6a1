"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages except the
last return only the document columns. From the second stage on, rows are deduplicated by id, keeping the maximum
text, and rows with a null id are dropped. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.filesystem import Folder
from quayside.llm.corpus import deduplicate_by_key
from quayside.llm.decontamination import find_contamination
from quayside.llm.mixing import mix_sources
from quayside.llm.near_dedup import near_duplicate_groups
from quayside.llm.quality import fit_quality_classifier
from quayside.llm.queries import (
    SOURCE_WEIGHTS,
    new_token_folder,
    read_table,
    tokenize_to,
)
from quayside.llm.steps import CheckpointedStep, checkpoint_step, store, stores_result
from quayside.operators.joins import lookup_join
from quayside.session import build_session
from quayside.sources.manifest import compute_fingerprint

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the rows and keep those classified as prose. Null and blank texts are dropped."""
    return fit_quality_classifier(docs).filter(docs.select(DOCUMENT_COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, using a 0.8 similarity threshold on five-word shingles.

    Null and blank texts never match and are kept.
    """
    return _exclude_documents(
        docs,
        near_duplicate_groups(docs, threshold=0.8, shingle_words=5).filter("NOT kept"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Null and blank texts are kept."""
    contamination_df = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )
    return _exclude_documents(
        docs, store(contamination_df.filter("contaminated").select("doc_id"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight, targeting the input's total word count.

    A document appears up to three times with its original id. Null counts as a source, and blank texts are not sampled.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return (
        mix_sources(docs, SOURCE_WEIGHTS, max_epochs=3, whole_documents=True)
        .rows(docs)
        .select("document.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, to token files in the checkpoint directory. The files are not cleaned up.

    Returns each row's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``shard``. Null text is treated as empty.
    """
    return tokenize_to(docs, new_token_folder(spark).uri)


STAGES = [
    ("quality", drop_junk),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("token_ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stores_result(stage)(spark, docs, sf_dir)
    return docs


def run_resumable(
    spark: SparkSession, data_dir: str, out_dir: str
) -> dict[str, CheckpointedStep]:
    """Like :func:`run`, but checkpoint each stage under ``out_dir`` and skip completed stages.

    An interrupted run resumes at the unfinished stage. Checkpoints are keyed by a fingerprint of the input tables,
    so changed inputs trigger a full rerun. Use a new ``out_dir`` after changing a stage or the vocabulary. Token
    files are written to ``tokens`` in the last step's directory.
    """
    fingerprint = compute_fingerprint(
        spark, [f"{data_dir}/{table}.parquet" for table in ("documents", "benchmark")]
    )
    docs = read_table(spark, data_dir, "documents")
    steps = {}

    def run_stage(stage: Callable, df: DataFrame, folder: Folder) -> DataFrame:
        return (
            tokenize_to(df, (folder / "tokens").uri)
            if stage is tokenize
            else stage(spark, df, data_dir)
        )

    for name, stage in STAGES:
        steps[name] = checkpoint_step(
            Folder(spark, out_dir) / fingerprint / name, partial(run_stage, stage, docs)
        )
        docs = steps[name].rows()
    return steps


def main() -> None:
    """Run the pipeline from the command line and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn documents into token files, resuming an unfinished run."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out_dir", help="a folder for the results that all executors share"
    )
    args = parser.parse_args()
    for name, step in run_resumable(
        build_session("corpus-pipeline"), args.data_dir, args.out_dir
    ).items():
        print(f"{name}\t{step.rows().count()}\t{step.folder.uri}")


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    docs, _ = deduplicate_by_key(
        docs.select(DOCUMENT_COLUMNS), "doc_id", DOCUMENT_COLUMNS
    )
    return lookup_join(docs, excluded_df.select("doc_id"), ["doc_id"], "left_anti")


if __name__ == "__main__":
    main()
