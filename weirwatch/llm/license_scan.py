"""Detect license notices anywhere in a text using only built-in Spark functions.

MinHash bands of overlapping windows retrieve candidate templates from a small broadcast index. Each
candidate is verified by its exact containment: the fraction of its shingles found near the window.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.llm.columns import constant_table, null_to_empty, shingle_hashes
from weirwatch.llm.license_templates import TEMPLATES

MAX_TEMPLATE_CHARS = 1_000_000


@dataclass(frozen=True)
class MatchingParams:
    """Parameters for matching license templates.

    A template matches if at least ``min_containment`` of its shingles occur close together in a
    text. Windows contain ``window`` shingles and start every ``stride`` shingles. The number of
    bands is chosen to keep the false negative probability at or below ``max_miss``. Three-word
    shingles fit the shortest notices, and are selective enough that one row per band yields few
    false positive candidates.
    """

    shingle_words: int = 3
    min_containment: float = 0.8
    window: int = 6
    stride: int = 4
    rows_per_band: int = 1
    max_miss: float = 0.001

    def __post_init__(self) -> None:
        if not 0 < self.stride < self.window:
            raise ValueError(
                "windows must overlap: stride has to lie between 0 and window"
            )
        if not (0 < self.min_containment <= 1 and 0 < self.max_miss < 1):
            raise ValueError("min_containment and max_miss must lie between 0 and 1")

    def least_similarity(self, n_shingles: int) -> float:
        """Return a lower bound on the Jaccard similarity of the best window pair in any match.

        Missing shingles split a template into runs. The longest run, capped at the window overlap
        plus one, is fully contained in both a text window and a template window.
        """
        min_shared = math.ceil(self.min_containment * n_shingles - 1e-9)
        run_length = min(
            math.ceil(min_shared / (n_shingles - min_shared + 1)),
            self.window - self.stride + 1,
        )
        return run_length / (self.window + min(n_shingles, self.window) - run_length)

    def bands_for(self, n_shingles: int) -> int:
        """Return the number of bands needed to meet ``max_miss`` for a template of this length."""
        collision_prob = self.least_similarity(n_shingles) ** self.rows_per_band
        return math.ceil(math.log(self.max_miss) / math.log1p(-collision_prob))


def scan_licenses(
    docs_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    params: MatchingParams = MatchingParams(),
) -> DataFrame:
    """Return one row per distinct doc_id, with its sorted ``licenses`` and their ``matches``.

    ``templates`` maps each license to its template texts. Case and punctuation are ignored: words
    are runs of letters and digits. A match is a template's best span in the text, the earliest on
    ties: (first_word, last_word, license, containment), with zero-based word positions. It is
    dropped if a better match for another license overlaps most of it, as happens between versions.

    Texts of any length are scanned in full, and null or empty texts match nothing. Rows that share
    an id, including null, are reported together. Only ids and verified matches are shuffled.
    """
    templates_df = _build_template_table(docs_df.sparkSession, templates, params)
    shingle_counts = [
        row[0] for row in templates_df.select(F.size("shingles")).distinct().collect()
    ]
    n_bands = max(map(params.bands_for, shingle_counts), default=1)
    band_index_df = (
        _compute_band_keys(templates_df, 1, n_bands, params)
        .select("band_key", "template")
        .distinct()
    )
    template_shingles_df = templates_df.select(
        "template", "license", F.array_distinct("shingles").alias("wanted")
    )

    # Whole-stage codegen fuses everything up to the filter, so a text's shingles are not copied.
    shingled_df = docs_df.select(
        "doc_id", _hash_text_shingles(F.col("text"), params).alias("shingles")
    )
    candidates_df = (
        _compute_band_keys(shingled_df, params.stride, n_bands, params)
        .join(F.broadcast(band_index_df), "band_key")
        .join(F.broadcast(template_shingles_df), "template")
    )
    matches_df = _resolve_competing_matches(
        _verify_candidates(candidates_df, params)
    ).withColumnRenamed("doc_id", "found_id")
    doc_ids_df = docs_df.select("doc_id").distinct()
    matches = F.coalesce("matches", F.array())
    return doc_ids_df.join(
        matches_df, F.col("doc_id").eqNullSafe(F.col("found_id")), "left"
    ).select(
        "doc_id",
        F.sort_array(F.array_distinct(matches["license"])).alias("licenses"),
        matches.alias("matches"),
    )


def _hash_text_shingles(text: Column, params: MatchingParams) -> Column:
    words = F.array_remove(F.split(F.lower(null_to_empty(text)), r"[^\p{L}\p{N}]+"), "")
    return shingle_hashes(words, params.shingle_words)


def _build_template_table(
    spark: SparkSession, templates: Mapping[str, Sequence[str]], params: MatchingParams
) -> DataFrame:
    license_texts = [
        (license_id, text) for license_id, texts in templates.items() for text in texts
    ]
    if sum(len(text) for _, text in license_texts) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARS} characters"
        )
    records = [
        {"template": template_id, "license": license_id, "text": text}
        for template_id, (license_id, text) in enumerate(license_texts)
    ]
    templates_df = constant_table(
        spark, records, "template: int, license: string, text: string"
    )
    shingled_df = templates_df.withColumn(
        "shingles", _hash_text_shingles(F.col("text"), params)
    ).drop("text")
    return shingled_df.filter(F.size("shingles") > 0)


def _compute_band_keys(
    shingled_df: DataFrame, stride: int, n_bands: int, params: MatchingParams
) -> DataFrame:
    """Return one row per window and band, with the window's ``start`` and the ``band_key``."""
    last_start = F.greatest(F.size("shingles") - params.window + stride - 1, F.lit(0))
    window_shingles = {
        f"member_{i}": F.coalesce(
            F.get("shingles", F.col("start") + i), F.get("shingles", "start")
        )
        for i in range(params.window)
    }
    seeds = [
        F.col("band") * params.rows_per_band + row
        for row in range(params.rows_per_band)
    ]
    minhashes = [
        F.least(*(F.xxhash64(seed, shingle_col) for shingle_col in window_shingles))
        for seed in seeds
    ]
    return (
        shingled_df.withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(stride)))
        )
        .withColumns(window_shingles)
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1))))
        .select(*shingled_df.columns, "start", F.xxhash64(*minhashes).alias("band_key"))
    )


def _verify_candidates(candidates_df: DataFrame, params: MatchingParams) -> DataFrame:
    """Filter candidates by exact containment and keep the best match per document and template."""
    n_template_shingles = F.size("wanted")
    search_radius = F.ceil(n_template_shingles / params.min_containment).cast("int")
    search_start = F.greatest(F.col("start") - search_radius, F.lit(0))
    nearby_shingles = F.slice(
        "shingles",
        search_start + 1,
        F.col("start") - search_start + params.window + search_radius,
    )
    n_shared = F.size(F.array_intersect("wanted", nearby_shingles))
    verified_df = candidates_df.filter(
        n_shared / n_template_shingles >= params.min_containment
    ).select(
        "doc_id",
        "template",
        "license",
        n_template_shingles.alias("n_wanted"),
        search_start.alias("origin"),
        nearby_shingles.alias("nearby"),
        F.array_intersect(nearby_shingles, "wanted").alias("shared"),
    )

    def get_word_position(shared_index: int) -> Column:
        relative_position = F.array_position(
            "nearby", F.element_at("shared", shared_index)
        )
        return (F.col("origin") + relative_position - 1).cast("int")

    n_missing = F.col("n_wanted") - F.size("shared")
    match = F.struct(
        n_missing.alias("n_missing"),
        get_word_position(1).alias("first_word"),
        (get_word_position(-1) + params.shingle_words - 1).alias("last_word"),
        "license",
        (F.size("shared") / F.col("n_wanted")).alias("containment"),
        (F.size("shared") - n_missing).alias("support"),
    )
    matches_df = verified_df.select("doc_id", "template", match.alias("place"))
    return matches_df.groupBy("doc_id", "template").agg(F.min("place").alias("place"))


def _resolve_competing_matches(verified_df: DataFrame) -> DataFrame:
    """Collect each document's matches, resolving overlaps between different licenses.

    A match is dropped if most of it is overlapped by another license's match with higher
    ``support`` (shared shingles minus missing shingles).
    """

    def supersedes(other: Column, match: Column) -> Column:
        overlap_start = F.greatest(other["first_word"], match["first_word"])
        overlap_end = F.least(other["last_word"], match["last_word"])
        has_majority_overlap = (
            2 * (overlap_end - overlap_start) > match["last_word"] - match["first_word"]
        )
        is_other_license = other["license"] != match["license"]
        return (
            has_majority_overlap
            & is_other_license
            & (other["support"] > match["support"])
        )

    retained_matches = F.filter(
        "places", lambda m: ~F.exists("places", lambda other: supersedes(other, m))
    )
    matches = F.sort_array(
        F.transform(retained_matches, lambda m: m.dropFields("n_missing", "support"))
    )
    grouped_df = verified_df.groupBy("doc_id").agg(
        F.collect_list("place").alias("places")
    )
    return grouped_df.select("doc_id", matches.alias("matches"))
