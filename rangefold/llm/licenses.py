"""Detect license notices using MinHash LSH for candidates and exact containment for verification.

Documents and templates are split into overlapping windows of word shingles. Each document window's
MinHash bands are looked up in a broadcast index of the templates. Exact containment is computed in
a second pass, only for documents that share a bucket with a template.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    greatest,
    least,
    lit,
    lower,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rangefold.llm.columns import (
    let,
    phrase,
    positions,
    map_sliding_windows,
    split_words,
)
from rangefold.llm.corpus import join_annotations, read_documents
from rangefold.llm.license_texts import NOTICES
from rangefold.llm.minhash import bands_needed
from rangefold.scratch import materialize

# Limits the size of the broadcast index, which has at most one row per band per template word.
MAX_TEMPLATE_CHARS = 500_000

_TOKEN_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class ScanSettings:
    """Match threshold and LSH parameters, including the target false negative rate (`miss`)."""

    min_percent: int = 80
    shingle_words: int = 3
    window_shingles: int = 4
    stride: int = 3
    miss: float = 1e-4

    def __post_init__(self):
        if not (0 < self.min_percent <= 100 and 0 < self.stride < self.window_shingles):
            raise ValueError(
                "min_percent must be in (0, 100], and the windows must overlap"
            )

    @property
    def bands(self) -> int:
        """Number of bands for the worst case, where each matching shingle is alone in its window.

        This is also why each band is a single MinHash value. If the text contains m of a template
        window's n shingles, one is the minimum on both sides with probability m / (n + width - 1).
        """
        width = self.window_shingles
        collision_probs = (
            max(1, self.min_percent * size // 100) / (size + width - 1)
            for size in range(1, width + 1)
        )
        return bands_needed(min(collision_probs), 1, self.miss)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return doc_id, `licenses` (sorted names) and the highest `containment` for each input row.

    `templates` are (license, text) pairs, and a license may have several. A document matches a
    template if it contains at least `min_percent` of the template's distinct shingles, at any
    position. Words are runs of letters and digits; case, punctuation and line breaks are ignored.
    There are no false positives, and the false negative probability is below `settings.miss`.

    Related licenses differ by only a word or two, so a match is dropped if another license's match
    has higher containment and covers at least `min_percent` of its shingles. Ties are retained.

    Unmatched rows, including those with null or empty text or a null doc_id, get empty `licenses`
    and null `containment`. Templates shorter than one shingle never match. Duplicate rows get the
    same result. Only doc_id and text are read.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
        )
    license_names = lit([name for name, _ in templates]).cast("array<string>")
    template_texts = lit([text for _, text in templates]).cast("array<string>")
    texts_df = docs.select("doc_id", "text")

    templates_df = docs.sparkSession.tvf.posexplode(template_texts).toDF(
        "template", "text"
    )
    index_df = _compute_lsh_buckets(
        templates_df, "template", settings, stride=1
    ).distinct()
    collisions_df = _compute_lsh_buckets(
        texts_df, "doc_id", settings, settings.stride
    ).join(broadcast(index_df), "bucket")
    candidates_df = materialize(
        collisions_df.groupBy("doc_id").agg(collect_set("template").alias("templates"))
    )

    def verify_candidates(doc_shingles: Column) -> Column:
        def compute_overlap(template_id: Column) -> Column:
            return let(
                array_distinct(
                    _build_shingles(template_texts[template_id], settings, phrase)
                ),
                lambda template_shingles: struct(
                    license_names[template_id].alias("license"),
                    array_intersect(doc_shingles, template_shingles).alias("found"),
                    F.size(template_shingles).alias("wanted"),
                ),
            )

        overlaps = transform("retrieved.templates", compute_overlap)
        min_percent = settings.min_percent
        valid_matches = F.filter(
            overlaps, lambda m: 100 * F.size(m.found) >= min_percent * m.wanted
        )
        return let(
            valid_matches,
            lambda matches: _drop_overlapping_matches(matches, min_percent),
        )

    annotated_df = join_annotations(
        texts_df, candidates_df, "retrieved", {"doc_id": col("doc_id")}, "left"
    )
    verified_matches = let(_build_shingles("text", settings, phrase), verify_candidates)
    matches = when(col("retrieved").isNotNull(), verified_matches)
    licenses = coalesce(sort_array(array_distinct("matches.license")), array())
    containment = array_max(transform("matches", _containment))
    return annotated_df.select("doc_id", matches.alias("matches")).select(
        "doc_id", licenses.alias("licenses"), containment.alias("containment")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def _containment(match: Column) -> Column:
    return F.size(match.found) / match.wanted


def _drop_overlapping_matches(matches: Column, min_percent: int) -> Column:
    def is_superseded_by(match: Column, other: Column) -> Column:
        intersection_size = F.size(array_intersect(match.found, other.found))
        return (
            (other.license != match.license)
            & (_containment(other) > _containment(match))
            & (100 * intersection_size >= min_percent * F.size(match.found))
        )

    return F.filter(
        matches,
        lambda match: ~exists(matches, lambda other: is_superseded_by(match, other)),
    )


def _build_shingles(
    text: Column | str, settings: ScanSettings, combine: Callable[..., Column]
) -> Column:
    return map_sliding_windows(
        split_words(lower(text), _TOKEN_PATTERN), settings.shingle_words, combine
    )


def _compute_lsh_buckets(
    texts_df: DataFrame, key_col: str, settings: ScanSettings, stride: int
) -> DataFrame:
    """Return (`key_col`, bucket) per window and band, pipelined through a single codegen loop."""
    hashed_df = texts_df.select(
        key_col, explode(array(_build_shingles("text", settings, xxhash64)))
    )
    shingles = col("col")
    width = settings.window_shingles
    n_shingles = F.size(shingles)
    # A short final window is padded with the last shingle, which does not affect the minimum.
    starts = positions(
        greatest(n_shingles - (width - stride), least(n_shingles, lit(1))), stride
    )
    shingle_cols = [f"shingle_{offset}" for offset in range(width)]
    windows_df = hashed_df.select(
        key_col, shingles, explode(starts).alias("start")
    ).select(
        key_col,
        *(
            shingles[least(col("start") + offset, n_shingles - 1)].alias(col_name)
            for offset, col_name in enumerate(shingle_cols)
        ),
    )
    bands_df = windows_df.withColumn("band", explode(lit(list(range(settings.bands)))))
    min_hash = least(*(xxhash64("band", col_name) for col_name in shingle_cols))
    return bands_df.select(key_col, min_hash.alias("bucket"))
