"""License notice detection using only built-in DataFrame functions."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.evaluation import evaluate_once
from quayside.llm.corpus import prepare_documents
from quayside.llm.license_templates import TEMPLATES, LicenseTemplate
from quayside.sources.generated import literal_table

# Bounds the broadcast index, which has at most one row per band for every two template characters.
MAX_INDEXED_CHARACTERS = 50_000


@dataclass(frozen=True)
class WindowLshConfig:
    """MinHash LSH settings for sliding windows of ``window`` shingles that start every ``stride`` words.

    Windows overlap so that any :attr:`longest_run` consecutive shingles fall within a single window. Templates are
    indexed by runs of consecutive shingles, and a window containing a run of length ``k`` has a Jaccard similarity of
    at least ``k / window`` with it. The band count is chosen so that a single-shingle run is missed with probability
    at most ``miss_probability``. Longer runs use as many rows per band as that bound allows, to reduce false positives.
    """

    shingle_words: int = 3
    window: int = 6
    stride: int = 4
    miss_probability: float = 1e-4

    def __post_init__(self) -> None:
        if not (
            self.shingle_words >= 1
            and 1 < self.stride <= self.window
            and 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "Windows must leave no gaps, and the miss probability must be a share."
            )

    @property
    def longest_run(self) -> int:
        """The maximum number of consecutive shingles guaranteed to fall within one window."""
        return self.window - self.stride + 1

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        return math.ceil(math.log(self.miss_probability) / math.log1p(-1 / self.window))

    def rows(self, run_length: int) -> int:
        """Return the number of rows per band for a run of ``run_length`` distinct shingles."""
        return math.floor(
            math.log(1 / self.window) / math.log(run_length / self.window)
        )

    def collision_probability(self, run_length: int) -> float:
        """Return a lower bound on the probability that a run shares a bucket with a window containing it."""
        return (
            1 - (1 - (run_length / self.window) ** self.rows(run_length)) ** self.bands
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    lsh_config: WindowLshConfig | None = None,
    max_indexed_characters: int = MAX_INDEXED_CHARACTERS,
) -> DataFrame:
    """Detect licenses by finding passages that contain at least ``min_containment`` of a template's shingles.

    Text is lowercased and tokenized into alphanumeric words. A passage may be up to ``1 / min_containment`` times as
    long as the template. Within a license family, only the licenses with the highest containment are reported.

    Returns ``doc_id``, the sorted ``licenses``, and ``matches`` with one struct per license: the ``license``, its
    ``containment``, and the zero-based ``first_word`` and normalised text of the best ``passage``. Ties go to the
    earliest passage.

    Candidates are retrieved with LSH (see :class:`WindowLshConfig`), then verified by computing exact containment.
    The false negative bound also holds for copies with substituted, inserted or deleted words. The index is broadcast
    to avoid shuffling the texts; templates beyond ``max_indexed_characters`` are processed in additional scans.

    Documents with no match, including those with null or empty text, get empty arrays. Texts are never truncated.
    Templates shorter than one shingle never match. Rows are deduplicated by id, keeping the maximum text value; rows
    with a null id and extra columns are ignored. Empty input produces an empty result.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("The containment must be a positive share.")
    lsh_config = lsh_config or WindowLshConfig()
    docs, _ = prepare_documents(docs)
    batch_matches = []
    for batch in _batch_templates(templates, max_indexed_characters):
        templates_df = _prepare_templates(
            docs.sparkSession, batch, min_containment, lsh_config.shingle_words
        )
        batch_matches.append(
            _verify_candidates(
                _find_candidates(docs, _index(templates_df, lsh_config), lsh_config),
                templates_df,
                lsh_config,
            )
        )

    matches = reduce(DataFrame.unionByName, batch_matches)
    sort_key = F.struct(
        (-F.col("containment")).alias("shortfall"),
        "first_word",
        "passage",
        "containment",
    )
    best_per_license = (
        matches.groupBy("doc_id", "family", "license")
        .agg(F.min(sort_key).alias("best"))
        .select("*", "best.*")
    )
    family_rank = F.rank().over(
        Window.partitionBy("doc_id", "family").orderBy("shortfall")
    )
    best_per_family = best_per_license.withColumn("place", family_rank).filter(
        "place = 1"
    )
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("license", "containment", "first_word", "passage"))
    )
    result = docs.select("doc_id").join(
        best_per_family.groupBy("doc_id").agg(sorted_matches.alias("matches")),
        "doc_id",
        "left",
    )
    result = result.withColumn("matches", F.coalesce("matches", F.array()))
    return result.select(
        "doc_id", F.col("matches.license").alias("licenses"), "matches"
    )


def _batch_templates(
    templates: Sequence[LicenseTemplate], max_characters: int
) -> Iterator[list[LicenseTemplate]]:
    batch, batch_characters = [], 0
    for template in templates:
        if len(template.text) > max_characters:
            raise ValueError(
                f"A template of {template.license} is longer than max_indexed_characters."
            )
        if batch_characters + len(template.text) > max_characters:
            yield batch
            batch, batch_characters = [], 0
        batch.append(template)
        batch_characters += len(template.text)
    yield batch


def _extract_words(text_col: str) -> Column:
    return evaluate_once(
        F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def _build_shingles(words_col: str, shingle_words: int) -> Column:
    start_words = F.slice(
        words_col, 1, F.greatest(F.size(words_col) - shingle_words + 1, F.lit(0))
    )
    return evaluate_once(
        F.transform(
            start_words,
            lambda _, i: F.array_join(F.slice(words_col, i + 1, shingle_words), " "),
        )
    )


def _minhash(hashes: Sequence[Column], row: int) -> Column:
    """Return the MinHash of the shingle hashes for the given row of the current ``band``."""
    seed = F.col("band") if row == 0 else F.hash("band", F.lit(row))
    return F.least(*(F.hash(value.bitwiseXOR(seed)) for value in hashes))


def _band_seeds(lsh_config: WindowLshConfig) -> Column:
    return F.explode(
        F.array(*(F.hash(F.lit(band)) for band in range(lsh_config.bands)))
    )


def _bucket_key(hashes: Sequence[Column]) -> Column:
    """Combine the band seed and the band's first MinHash into a 64-bit join key."""
    return F.shiftleft(F.col("band").cast("bigint"), 32).bitwiseXOR(
        _minhash(hashes, 0).cast("bigint")
    )


def _prepare_templates(
    spark: SparkSession,
    templates: list[LicenseTemplate],
    min_containment: float,
    shingle_words: int,
) -> DataFrame:
    """Return each template with its shingles, minimum overlap (``needed``) and maximum passage length (``span``)."""
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    templates_df = literal_table(
        spark, rows, "template int, license string, family string, text string"
    )
    shingled = templates_df.withColumn("words", _extract_words("text")).withColumn(
        "ordered", _build_shingles("words", shingle_words)
    )
    distinct_shingles = F.array_distinct("ordered")
    return shingled.filter(F.size("ordered") > 0).withColumns(
        {
            "wanted": distinct_shingles,
            "needed": F.ceil(
                F.round(F.size(distinct_shingles) * min_containment, 9)
            ).cast("int"),
            "span": F.floor(F.round(F.size("ordered") / min_containment, 9)).cast(
                "int"
            ),
        }
    )


def _index(templates: DataFrame, lsh_config: WindowLshConfig) -> DataFrame:
    """Build the LSH index of template shingle runs, sized so that even the most edited match has one run intact."""
    intact_run_length = F.ceil(
        F.col("needed") / (F.size("ordered") - F.col("needed") + 1)
    )
    with_run_length = templates.withColumn(
        "length", F.least(intact_run_length, F.lit(lsh_config.longest_run)).cast("int")
    )
    run_starts = with_run_length.withColumn(
        "first",
        F.explode(F.sequence(F.lit(1), F.size("ordered") - F.col("length") + 1)),
    )
    runs = run_starts.select(
        "template",
        "span",
        F.array_distinct(F.slice("ordered", "first", "length")).alias("run"),
    )

    # Pad shorter runs with their first shingle, which leaves the MinHash unchanged.
    shingles = [
        F.coalesce(F.get("run", i), F.get("run", 0))
        for i in range(lsh_config.longest_run + 1)
    ]
    hashes = [F.hash(F.split(shingle, " ")) for shingle in shingles]
    rows_per_band = F.element_at(
        F.lit([lsh_config.rows(i + 1) for i in range(lsh_config.longest_run)]),
        F.size("run"),
    )
    extra_minhashes = [
        F.when(rows_per_band > row, _minhash(hashes, row)).alias(f"row_{row}")
        for row in _remaining_band_rows(lsh_config)
    ]
    banded = runs.withColumn("band", _band_seeds(lsh_config))
    return banded.select(
        "template", "span", _bucket_key(hashes).alias("bucket"), *extra_minhashes
    ).distinct()


def _remaining_band_rows(lsh_config: WindowLshConfig) -> range:
    return range(1, lsh_config.rows(lsh_config.longest_run))


def _find_candidates(
    docs: DataFrame, index: DataFrame, lsh_config: WindowLshConfig
) -> DataFrame:
    """Return the ``region`` of words around each window that shares an LSH bucket with a ``template``.

    Whole-stage codegen turns the window and band explodes into loops, so only the candidate regions are shuffled.
    """
    tokenized = docs.select("doc_id", _extract_words("text").alias("words")).filter(
        F.size("words") >= lsh_config.shingle_words
    )
    window_starts = F.sequence(
        F.lit(0), F.size("words") - lsh_config.shingle_words, F.lit(lsh_config.stride)
    )
    words = [
        F.get("words", F.col("at") + offset)
        for offset in range(lsh_config.window + lsh_config.shingle_words - 1)
    ]
    shingles = {
        f"shingle_{i}": F.hash(*words[i : i + lsh_config.shingle_words])
        for i in range(lsh_config.window)
    }
    banded = (
        tokenized.withColumn("at", F.explode(window_starts))
        .withColumns(shingles)
        .withColumn("band", _band_seeds(lsh_config))
    )

    hashes = [F.col(name) for name in shingles]
    join_condition = _bucket_key(hashes) == F.col("bucket")
    for row in _remaining_band_rows(lsh_config):
        join_condition &= F.col(f"row_{row}").isNull() | (
            F.col(f"row_{row}") == _minhash(hashes, row)
        )

    # Align regions to a grid so that the many windows matching one notice deduplicate to one or two regions.
    grid_size = F.col("span") + lsh_config.window + lsh_config.shingle_words
    region_start = F.greatest(
        F.col("at") - F.col("at") % grid_size - grid_size, F.lit(0)
    )
    region = F.slice("words", region_start + 1, 3 * grid_size)
    hits = banded.join(F.broadcast(index), join_condition)
    return hits.select(
        "doc_id", "template", region_start.alias("origin"), region.alias("region")
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, templates: DataFrame, lsh_config: WindowLshConfig
) -> DataFrame:
    """Return the best passage in each candidate region, if it meets the containment threshold."""

    def count_overlap(template_position: Column, start: Column) -> Column:
        overlap = F.size(
            F.array_except(
                F.slice("found", start + 1, F.col("span")),
                F.array(F.lit(0).cast("bigint")),
            )
        )
        return F.when(template_position > 0, overlap).otherwise(0)

    template_lookup = templates.select(
        "template", "license", "family", "wanted", "needed", "span"
    )
    template_positions = F.transform(
        "shingles", lambda shingle: F.array_position("wanted", shingle)
    )
    scored = (
        candidates.join(F.broadcast(template_lookup), "template")
        .withColumn("shingles", _build_shingles("region", lsh_config.shingle_words))
        .withColumn("found", evaluate_once(template_positions))
        .withColumn("held", evaluate_once(F.transform("found", count_overlap)))
    )
    max_overlap = F.array_max("held")
    best_start = F.array_position("held", max_overlap).cast("int")
    return scored.filter(max_overlap >= F.col("needed")).select(
        "doc_id",
        "family",
        "license",
        (max_overlap / F.size("wanted")).alias("containment"),
        (F.col("origin") + best_start - 1).alias("first_word"),
        F.array_join(
            F.slice("region", best_start, F.col("span") + lsh_config.shingle_words - 1),
            " ",
        ).alias("passage"),
    )
