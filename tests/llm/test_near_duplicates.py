import random
import re

import numpy as np
import pytest

from econlake.llm import crowds, near_duplicates
from econlake.llm.components import connected_components
from econlake.llm.minhash import MinHash
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents,
    first_ids,
    brute_force_similar_pairs,
    generate_words,
    perturb_words,
    build_shingles,
    with_conflicting_columns,
    split_words,
)
from tests.support import frame, rows

STRICT_MINHASH = MinHash(shingle_words=3, min_percent=85)


def brute_force_duplicate_groups(docs, minhash: MinHash) -> list[tuple]:
    lowercased = {
        doc_id: re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for doc_id, text in rows(docs)
    }
    shingle_sets = {
        doc_id: build_shingles(split_words(text), minhash.shingle_words)
        for doc_id, text in lowercased.items()
    }
    component_ids = first_ids(
        shingle_sets, brute_force_similar_pairs(shingle_sets, minhash.min_percent)
    )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in sorted(shingle_sets)
    ]


def generate_variants(base: list[str], count: int, seed: int) -> list[list[str]]:
    """Generate variants above and below the similarity threshold. Some are truncated and some share the same edits."""
    rng = random.Random(seed)
    edit_positions = (
        rng.sample(range(len(base)), rng.randint(1, 5)) for _ in range(count)
    )
    return [
        perturb_words(base, *positions, mark=rng.choice("xyz"))[
            rng.choice([0, 0, 3, 9]) :
        ]
        for positions in edit_positions
    ]


def test_duplicate_groups_match_brute_force(spark):
    chain = generate_words(400, 1)
    long_text = generate_words(60_000, 2)
    texts = [
        *(chain[start : start + 100] for start in range(0, 300, 7)),
        *generate_variants(generate_words(100, 3), 300, seed=1),
        *generate_variants(
            perturb_words(generate_words(100, 3), *range(0, 100, 20)), 100, seed=2
        ),
        *generate_variants(generate_words(80, 4), 9, seed=3),
        *(generate_words(22, 5)[:length] for length in (22, 19, 16)),
        *(long_text, long_text[:-100], long_text[:30_000] + generate_words(30_000, 6)),
        *[generate_words(40, 7)] * 200,
        *(
            None,
            None,
            "",
            "",
            " \t\n",
            "One",
            "oNE\r",
            "one two",
            "two one",
            "É",
            "é",
            "a\xa0b",
            "a\x1cb",
            "a\x0bb",
        ),
    ]
    random.Random(0).shuffle(texts)
    docs = make_documents(spark, texts).repartition(5)
    assert rows(
        near_duplicates.find_duplicate_groups(docs, STRICT_MINHASH)
    ) == brute_force_duplicate_groups(docs, STRICT_MINHASH)


def test_large_near_duplicate_cluster_is_grouped_without_enumerating_all_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_open_pairs = crowds.open_pairs

    def open_pairs_spy(*args):
        pairs = original_open_pairs(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(crowds, "open_pairs", open_pairs_spy)
    rng, base = random.Random(0), generate_words(150)
    edit_positions = range(2, 148, 4)
    texts = [
        perturb_words(base, *rng.sample(edit_positions, 1 + i % 8), mark=str(i))
        for i in range(4_000)
    ]
    groups = near_duplicates.find_duplicate_groups(
        make_documents(spark, [base, *texts]), STRICT_MINHASH
    )
    assert groups.filter("component_id = 0").count() == 2_001
    assert groups.filter("kept").count() == 2_001
    assert pair_counts[0] < len(texts)


def test_templated_pages_are_compared_in_tiles_without_materializing_all_pairs(
    spark, monkeypatch
):
    pair_dfs = []
    original_open_pairs = crowds.open_pairs
    monkeypatch.setattr(
        crowds,
        "open_pairs",
        lambda prefix_matches: pair_dfs.append(original_open_pairs(prefix_matches))
        or pair_dfs[0],
    )
    monkeypatch.setattr(crowds, "TILE_SETS", 300)
    rng = random.Random(0)
    template = list(enumerate(generate_words(200)))
    texts = [
        [word + rng.choice("abc") * (position % 10 == 5) for position, word in template]
        for _ in range(1_000)
    ]
    docs = make_documents(spark, texts)
    expected = brute_force_duplicate_groups(docs, STRICT_MINHASH)
    assert rows(near_duplicates.find_duplicate_groups(docs, STRICT_MINHASH)) == expected
    assert sum(not kept for *_, kept in expected) > 30
    assert pair_dfs[0].count() < 20 * len(texts)


def test_handles_null_ids_and_duplicate_rows(spark):
    text_a, text_b, text_c = (" ".join(generate_words(30, seed)) for seed in range(3))
    input_rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (7, f"{text_a} end"),
        (7, text_b),
        (None, text_c),
        (None, text_c),
        (9, None),
    ]
    docs = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, [*input_rows, (9, None)]),
        "kept",
        "component",
        "first_id",
    )
    assert rows(near_duplicates.find_duplicate_groups(docs)) == [
        *[(None, 26, None, True)] * 2,
        (None, 26, 5, False),
        *[(5, 26, 5, True)] * 2,
        (7, 26, 7, True),
        (7, 27, 5, False),
        *[(9, 0, 9, True)] * 2,
    ]
    deduplicated = near_duplicates.deduplicate_documents(docs).toArrow()
    assert rows(deduplicated, "doc_id", "text") == [
        (None, text_c),
        (5, text_a),
        (7, text_b),
        (9, None),
        (9, None),
    ]
    assert deduplicated.column_names == docs.columns
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert rows(near_duplicates.deduplicate_documents(make_documents(spark, []))) == []


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimates_correct_for_random_collisions(spark, bits):
    minhash = MinHash(shingle_words=1, permutations=1024, bits=bits)
    words = [f"w{n}" for n in range(2_000)]
    shifts = [0, 100, 500, 1_000]
    docs = make_documents(spark, [words[shift : shift + 1_000] for shift in shifts])
    signatures = np.array(
        [
            signature
            for _, signature in rows(
                docs.select("doc_id", minhash.sketch("text")["signature"])
            )
        ]
    )
    assert signatures.shape == (4, 1024 * bits // 64)
    exact_jaccard = [(1_000 - shift) / (1_000 + shift) for shift in shifts]
    assert minhash.estimates(signatures, signatures[0]) == pytest.approx(
        exact_jaccard, abs=0.08
    )


def test_pairs_at_threshold_share_lsh_band_and_pass_estimate_filter(spark):
    texts = [
        generate_words(22, seed)[:length]
        for seed in range(3_000)
        for length in (22, 19)
    ]
    sketches_df = make_documents(spark, texts).select(
        "doc_id", STRICT_MINHASH.sketch("text").alias("sketch")
    )
    _, buckets, signatures = map(
        np.array,
        zip(*rows(sketches_df.select("doc_id", "sketch.buckets", "sketch.signature"))),
    )
    num_bands, rows_per_band = STRICT_MINHASH.banding()
    shared_bands = (buckets[::2] == buckets[1::2]).sum(axis=1)
    assert shared_bands.min() > 0
    assert shared_bands.mean() == pytest.approx(
        num_bands * 0.85**rows_per_band, rel=0.03
    )
    assert (
        STRICT_MINHASH.estimates(signatures[::2], signatures[1::2]).min()
        >= STRICT_MINHASH.least_estimate()
    )


def test_open_pairs_include_all_cross_component_edges(spark):
    rng = random.Random(1)
    shingle_sets = {
        node: set(rng.sample(range(16), rng.randint(9, 15))) for node in range(120)
    }
    input_rows = [
        (node, node % 3, len(shingles), list(shingles))
        for node, shingles in shingle_sets.items()
    ]
    nodes_df = frame(
        spark,
        "node long, component long, n_shingles long, shingles array<long>",
        input_rows,
    )
    edges = {
        (left, right)
        for left, right in brute_force_similar_pairs(shingle_sets, 85)
        if left % 3 != right % 3
    }
    assert len(edges) > 100
    assert edges <= set(
        rows(
            crowds.open_pairs(
                crowds.find_prefix_matches(
                    nodes_df, STRICT_MINHASH, max_seekers=len(shingle_sets)
                )
            )
        )
    )


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    edges = [(n, n + 1) for n in range(300)] + [(1_000, n) for n in range(1_001, 3_000)]
    edges += [(-1, -2), (-2, -1), (-5, -5)]
    labels = dict(
        rows(connected_components(frame(spark, "left long, right long", edges)))
    )
    expected_components = first_ids(labels, edges)
    assert set(labels) == {node for edge in edges for node in edge} - {-5}
    assert (
        len({(expected_components[node], label) for node, label in labels.items()})
        == len(set(labels.values()))
        == 3
    )


@pytest.mark.parametrize(
    "settings",
    [{"bits": 3}, {"min_percent": 0}, {"min_percent": 1}, {"permutations": 100}],
)
def test_rejects_invalid_minhash_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)
