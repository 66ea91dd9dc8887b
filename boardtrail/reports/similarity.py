"""Find each posting's most similar postings at other companies, by Jaccard similarity of their skills.

An all-pairs comparison is quadratic, and with a few dozen common skills an inverted index does not help.
This module uses a linear, approximate nearest-neighbour search instead:

- Postings with identical skill sets are deduplicated into one *profile*, which is searched once.
- Profiles are sorted in several MinHash orderings, which put similar sets close together (Bawa et al.,
  "LSH Forest", 2005), and compared within blocks of neighbours.
- Each profile is also compared with a few postings for each of its skills. Every posting therefore gets
  its full number of matches; the approximation can only lower their similarity.

The ``offers`` column holds candidate postings: the best ``2 * top``, with at most ``top`` per company.
This guarantees that the best ``top`` are still available after excluding any one company.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    asc,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from boardtrail.operators.relational import salted_join, adaptive_skew_join, top_per_key
from boardtrail.operators.sets import SETS_PER_BLOCK, blocks, build_incidence_matrix
from boardtrail.session import materialize

_MATCH_SCHEMA = (
    "profile_id bigint, job_id bigint, company_slug string, similarity double"
)


def find_similar_postings(
    baskets: DataFrame,
    top: int = 5,
    num_orderings: int = 8,
    block_size: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Rank up to ``top`` matches, with exact similarity, per ``job_id``, ``company_slug`` and ``skill_ids`` row."""
    baskets = materialize(
        baskets.select("job_id", "company_slug", "skill_ids").filter(
            F.size("skill_ids") > 0
        )
    )
    profile_postings = baskets.withColumnRenamed("skill_ids", "profile")
    # Key each profile by its minimum job id, which is much cheaper to sort and shuffle than its skill array.
    min_job_id = col("offers")[0]["job_id"]
    profiles = materialize(
        _collect_top_candidates(
            profile_postings, "profile", asc("job_id"), top
        ).withColumn("profile_id", min_job_id)
    )

    neighbours = _match_sorted_neighbours(profiles, top, num_orderings, block_size)
    candidates = neighbours.unionByName(_match_by_shared_skill(profiles, baskets, top))
    top_candidates = _collect_top_candidates(
        candidates.repartition("profile_id").distinct(),
        "profile_id",
        desc("similarity"),
        top,
    )
    profile_candidates = top_candidates.join(
        profiles.selectExpr("profile_id", "profile AS skill_ids"), "profile_id"
    )

    other_company_matches = F.filter(
        "offers", lambda candidate: candidate["company_slug"] != col("company_slug")
    )
    joined = adaptive_skew_join(baskets, profile_candidates, ["skill_ids"], "inner")
    return joined.select(
        "job_id",
        posexplode(F.slice(other_company_matches, 1, top)).alias("place", "offer"),
    ).selectExpr(
        "job_id",
        "place + 1 AS match_rank",
        "offer.job_id AS similar_job_id",
        "offer.similarity",
    )


def _collect_top_candidates(
    candidates: DataFrame, key: str, order_by: Column, top: int
) -> DataFrame:
    """Collect the best ``2 * top`` candidates per ``key`` into ``offers``, best first, at most ``top`` per company."""
    sort_order = [order_by, asc("job_id")]
    top_per_company = top_per_key(
        candidates, [key, "company_slug"], sort_order, top, "place"
    ).drop("place")
    ranked = top_per_key(top_per_company, [key], sort_order, 2 * top, "place")
    candidate = struct("place", *(name for name in candidates.columns if name != key))
    return ranked.groupBy(key).agg(sort_array(collect_list(candidate)).alias("offers"))


def _match_sorted_neighbours(
    profiles: DataFrame, top: int, num_orderings: int, block_size: int
) -> DataFrame:
    signature = sort_array(transform("profile", lambda skill: F.hash("seed", skill)))
    seeded = profiles.withColumn(
        "seed", explode(lit(list(range(num_orderings))))
    ).withColumn("signature", signature)
    ordered = seeded.repartitionByRange("seed", "signature").sortWithinPartitions(
        "seed", "signature"
    )
    search = partial(_search_blocks, top=top, size=block_size)
    return ordered.select("seed", "profile_id", "profile", "offers").mapInArrow(
        search, _MATCH_SCHEMA
    )


def _match_by_shared_skill(
    profiles: DataFrame, baskets: DataFrame, top: int
) -> DataFrame:
    mentions = baskets.withColumn("skill_id", explode("skill_ids"))
    skill_candidates = _collect_top_candidates(
        mentions, "skill_id", F.size("skill_ids").asc(), top
    )
    profile_skills = profiles.select(
        "profile_id", "profile", explode("profile").alias("skill_id")
    )
    joined = salted_join(
        profile_skills,
        skill_candidates,
        ["skill_id"],
        spread_by="profile_id",
        how="inner",
    )
    candidate_pairs = joined.select("profile_id", "profile", inline("offers"))
    similarity = F.size(array_intersect("profile", "skill_ids")) / F.size(
        array_union("profile", "skill_ids")
    )
    return candidate_pairs.select(
        "profile_id", "job_id", "company_slug", similarity.alias("similarity")
    )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], top: int, size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, starts, lengths = np.unique(
            batch["seed"].to_numpy(), return_index=True, return_counts=True
        )
        for block in blocks(map(batch.slice, starts, lengths), size):
            yield _select_block_candidates(block, top)


def _select_block_candidates(block: pa.RecordBatch, top: int) -> pa.RecordBatch:
    """For each profile in a block, return the block's candidates that could rank among its top matches."""
    _, matrix = build_incidence_matrix(block["profile"])
    intersections = (matrix @ matrix.T).astype(np.float64)
    set_sizes = intersections.diagonal()
    profile_indices = np.repeat(
        np.arange(block.num_rows), block["offers"].value_lengths().to_numpy()
    )
    similarity = (intersections / (set_sizes[:, None] + set_sizes - intersections))[
        :, profile_indices
    ]
    candidates = block["offers"].flatten()
    company_codes = (
        candidates.field("company_slug").dictionary_encode().indices.to_numpy()
    )

    # At most one company can hold a majority of the top candidates. If one does, its code is the median.
    top_indices = _top_k_indices(similarity, 2 * top)
    dominant_company = np.sort(company_codes[top_indices], axis=1)[
        :, top_indices.shape[1] // 2
    ]
    top_other_indices = _top_k_indices(
        np.where(company_codes == dominant_company[:, None], 0, similarity), top
    )

    selected_indices = np.sort(np.hstack([top_indices, top_other_indices]), axis=1)
    is_distinct = np.diff(selected_indices, axis=1, prepend=-1) > 0
    rows, positions = np.nonzero(
        is_distinct & (np.take_along_axis(similarity, selected_indices, axis=1) > 0)
    )
    columns = selected_indices[rows, positions]
    matches = candidates.take(columns)
    return pa.record_batch(
        {
            "profile_id": block["profile_id"].take(rows),
            "job_id": matches.field("job_id"),
            "company_slug": matches.field("company_slug"),
            "similarity": similarity[rows, columns],
        }
    )


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the ``k`` largest values in each row."""
    k = min(k, values.shape[1])
    return np.argpartition(-values, k - 1, axis=1)[:, :k]
