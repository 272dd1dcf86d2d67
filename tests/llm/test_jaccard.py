import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweave.llm import queries
from clickweave.llm.arrays import Lists
from clickweave.llm.jaccard import drop_near_duplicates, jaccard_components
from clickweave.llm.linking import TILE_KEYS, assign_cross_group_tiles
from clickweave.llm.parity_sketch import (
    align_sketches,
    build_block_keys,
    build_folded_sketches,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_df,
    collect_sorted_tuples,
)


def brute_force(rows, threshold_percent=80, shingle_words=5):
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in sorted(corpus.deduplicate_by_id(rows).items()):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, 1 if words else 0))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    component_ids = corpus.find_connected_components(shingle_sets, edges)
    return sorted(
        (
            (doc_id, len(shingles), component_ids[doc_id])
            for doc_id, shingles in shingle_sets.items()
        ),
        key=repr,
    )


def make_near_threshold_corpus():
    generator = TextGenerator(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for length in (4, 5, 8, 9, 12, 20, 36, 37, 68, 70, 130, 260):
        words = generator.words(length)
        texts += [
            " ".join(words[: length - num_dropped])
            for num_dropped in {0, 1, (length - 4) // 5, (length - 4) // 5 + 1}
        ]
        texts += [generator.edited(" ".join(words), 1 + length // 45) for _ in range(6)]
    edit_chain = [generator.text(120)]
    boilerplate = generator.text(90)
    long_text = generator.text(30_000)
    for _ in range(25):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    templated_texts = [
        f"{boilerplate} {generator.text(generator.random.randint(9, 30))}"
        for _ in range(60)
    ]
    return corpus.with_edge_case_ids(
        generator.numbered(
            [
                *texts,
                long_text,
                generator.edited(long_text, 500),
                *templated_texts,
                *edit_chain,
            ]
        )
    )


@pytest.mark.parametrize(
    "percent, width, block", [(80, 5, 250_000), (80, 5, 1_000), (50, 2, 4_000)]
)
def test_components_match_brute_force_across_tile_sizes(spark, percent, width, block):
    rows = make_near_threshold_corpus()
    docs = corpus.with_conflicting_columns(make_df(spark, rows))
    components = jaccard_components(
        docs, threshold=percent / 100, shingle_words=width, block_shingles=block
    )
    assert collect_sorted_tuples(components) == brute_force(rows, percent, width)


def test_query_matches_brute_force(spark, tables):
    rows = corpus.read_table_rows(tables("sf0.01"), "documents", "doc_id", "text")
    assert collect_sorted_tuples(
        queries.near_duplicate_documents(spark, tables("sf0.01"))
    ) == brute_force(rows)


def test_threshold_is_inclusive_and_one_document_per_component_is_kept(spark):
    words = TextGenerator(2).words(104)
    rows = [
        (3, " ".join(words)),
        (2, " ".join(words[:84])),
        (1, " ".join(words[21:])),
        (4, None),
        (5, ""),
        (5, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        corpus.with_conflicting_columns(make_df(spark, rows))
    )
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "component_id")) == [
        (doc_id, "extra") for doc_id in (1, 2, 4, 5)
    ]


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(make_df(spark, [])).count() == 0


def as_sets(*sets):
    return Lists.of_lengths(
        np.concatenate(sets), [len(members) for members in sets]
    ).as_sets()


def test_hamming_distance_never_exceeds_symmetric_difference():
    rng = np.random.default_rng(0)
    for size in (1, 15, 16, 17, 200, 5000):
        hashes = rng.integers(0, 2**64, 2 * size, np.uint64)
        left = hashes[:size]
        right = hashes[size // 10 : size + size // 3]
        left_sketch, right_sketch = align_sketches(
            list(build_folded_sketches(as_sets(left, right)))
        )
        difference_size = len(np.setxor1d(left, right))
        assert (
            difference_size // 2
            <= np.bitwise_count(left_sketch ^ right_sketch).sum()
            <= difference_size
        )


def test_sets_matching_only_on_empty_blocks_share_a_key():
    same_block_hashes = np.arange(1, 11, dtype=np.uint64)
    set_indices, _, _, keys = build_block_keys(
        as_sets(same_block_hashes, same_block_hashes[:9]), Fraction(4, 5)
    )
    left_keys, right_keys = (
        set(keys.take(np.flatnonzero(set_indices == i)).values) for i in (0, 1)
    )
    assert left_keys & right_keys


def test_tiling_cost_is_linear_for_skewed_groups(spark):
    members = spark.range(5000).selectExpr(
        "0L AS bucket", "id", "if(id < 4997, 0L, id) AS group", "1 AS weight"
    )
    tiles = (
        assign_cross_group_tiles(members, 100)
        .groupBy(*TILE_KEYS)
        .agg(F.count("*"), F.count_if(F.col("id") >= 4997))
    )
    tile_sizes, singleton_counts = zip(
        *(row[-2:] for row in collect_sorted_tuples(tiles))
    )
    assert (
        max(tile_sizes) < 150
        and sum(tile_sizes) < 5200
        and set(singleton_counts) == {3}
    )
