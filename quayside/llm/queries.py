"""Predefined queries that run the corpus operators on a directory of tables. Each takes ``(spark, data_dir)``."""

import os
import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.filesystem import Folder
from quayside.llm.decontamination import find_contamination
from quayside.llm.embedding_dedup import embedding_duplicate_groups
from quayside.llm.licenses import scan_licenses
from quayside.llm.mixing import mix_sources
from quayside.llm.near_dedup import near_duplicate_groups
from quayside.llm.quality import fit_quality_classifier
from quayside.llm.substring_dedup import remove_repeated_passages
from quayside.llm.suffix_dedup import remove_repeated_bytes
from quayside.llm.token_files import read_token_files, write_token_files
from quayside.llm.tokenization import TextEncoder
from quayside.llm.toxicity import score_toxicity
from quayside.scratch import get_scratch_root

# Mixing weights assigned to sources round-robin, the tokenizer vocabulary file, and the end-of-document token id.
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

_ASCII_LOWER_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_NORMALISED_WORDS_SQL = (
    rf"regexp_extract_all({_ASCII_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and use it to score each of them."""
    docs = read_table(spark, data_dir, "documents")
    return fit_quality_classifier(docs).score(docs)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, capped at three epochs per source."""
    report = mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, max_epochs=3
    ).report()
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and return removal statistics per document."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_length("removed", "n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


BENCHMARK_HITS_SQL = f"""
WITH docs AS (SELECT doc_id, {_NORMALISED_WORDS_SQL} AS w FROM documents),
items AS (SELECT item_id, {_NORMALISED_WORDS_SQL} AS w FROM benchmark),
wanted AS (
    SELECT item_id, least(len(w), 10) AS size, unnest([w[i:i + 9] FOR i IN range(1, greatest(len(w) - 8, 2))]) AS run
    FROM items WHERE len(w) > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(w) - size + 2)) AS place,
           unnest([w[i:i + size - 1] FOR i IN range(1, len(w) - size + 2)]) AS run
    FROM docs, (SELECT DISTINCT size FROM wanted)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS found
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word FROM runs JOIN wanted USING (run))
    GROUP BY doc_id)
SELECT doc_id, coalesce(len(w), 0) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, found IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_length("items", "n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and return each document's offset and checksum. The files are deleted on application exit."""
    folder = new_token_folder(spark)
    offsets = tokenize_to(read_table(spark, data_dir, "documents"), folder.uri)
    folder.remove_on_exit()
    return offsets.drop("shard")


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_ASCII_LOWER_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([concat_ws(' ', w[i], w[i + 1], w[i + 2]) FOR i IN range(1, greatest(len(w) - 1, 2))]) AS shingle
    FROM docs WHERE len(w) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS goal FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON goal = one)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(goal) AS component_id, doc_id = min(goal) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.85 on three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85, shingle_words=3
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a fifth of the documents for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_toxicity(docs, labels.filter(~held_out)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "terms",
        "neighbours",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 35-word sequences and return removal statistics per document."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label, using a cosine similarity threshold of 0.93."""
    return embedding_duplicate_groups(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )


def new_token_folder(spark: SparkSession) -> Folder:
    """Return a unique path for token files under the shared checkpoint directory."""
    return get_scratch_root(spark) / f"quayside-tokens-{uuid.uuid4().hex}"


def tokenize_to(
    docs: DataFrame, output_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read them back to return each document's offset and checksum.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    encoder = TextEncoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        by_word=True,
    )
    write_token_files(docs, output_dir, encoder, END_ID)
    tokenized = read_token_files(docs.sparkSession, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "shard"
    )


def _array_length(column: str, alias: str) -> Column:
    return F.size(column).cast("bigint").alias(alias)
