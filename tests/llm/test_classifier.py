import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import spark_partition_id, xxhash64

from econlake.llm import classifier, queries
from econlake.llm.classifier import NgramFeatureHasher, FtrlOptimizer
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
)
from tests.support import frame, rows

LABEL_SCHEMA = "doc_id long, label int"
SMALL_FEATURES = NgramFeatureHasher(hash_bits=12)


def test_ftrl_matches_published_update_rule():
    rng = random.Random(0)
    ftrl = FtrlOptimizer(alpha=0.5, beta=1.0, l1=0.3, l2=0.1)
    examples = [
        ({n: rng.random() for n in rng.sample(range(30), 4)}, rng.randrange(2))
        for _ in range(60)
    ]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(index: int) -> float:
        if abs(z[index]) <= ftrl.l1:
            return 0.0
        return (math.copysign(ftrl.l1, z[index]) - z[index]) / (
            (ftrl.beta + n[index] ** 0.5) / ftrl.alpha + ftrl.l2
        )

    for vector, label in examples:
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(
                        compute_weight(index) * value for index, value in vector.items()
                    )
                )
            )
            - label
        )
        for index, value in vector.items():
            squared_grad_sum = n[index] + (error * value) ** 2
            z[index] += error * value - (
                squared_grad_sum**0.5 - n[index] ** 0.5
            ) / ftrl.alpha * compute_weight(index)
            n[index] = squared_grad_sum

    sparse_examples = [
        ((np.array(list(vector)), np.array(list(vector.values()))), label)
        for vector, label in examples
    ]
    learned_weights = ftrl.weights(*ftrl.learn(np.zeros((2, 30)), sparse_examples))
    assert learned_weights == pytest.approx(
        [compute_weight(index) for index in range(30)]
    )
    assert 0 < np.count_nonzero(learned_weights) < 30


def test_learns_word_order_and_generalizes_to_held_out_documents(spark):
    rng = random.Random(0)
    filler = [f"w{n}" for n in range(50)]
    texts = [
        rng.sample(filler, 8)
        + [["man", "bites", "dog"], ["dog", "bites", "man"]][n % 2]
        for n in range(600)
    ]
    docs_df = make_documents(spark, texts)
    labels_df = frame(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(400)])
    model = classifier.train(docs_df, labels_df, SMALL_FEATURES, epochs=2, learners=3)
    held_out = rows(model.score(docs_df.filter("doc_id >= 400")), "doc_id", "score")
    assert np.mean([(score > 0.5) == doc_id % 2 for doc_id, score in held_out]) >= 0.97
    retrained_model = classifier.train(
        docs_df.repartition(5),
        labels_df.repartition(2),
        SMALL_FEATURES,
        epochs=2,
        learners=3,
    )
    assert retrained_model.weights.tolist() == model.weights.tolist()


def reference_features(
    words: list[str], features: NgramFeatureHasher
) -> dict[int, float]:
    def hash_to_bucket(ngram: tuple) -> int:
        value = len(ngram)
        for word in ngram:
            value = (
                (value ^ xxhash.xxh3_64_intdigest(word.encode()))
                * 0x9E3779B97F4A7C15
                % 2**64
            )
            value ^= value >> 32
        return value >> (64 - features.hash_bits)

    ngrams_by_size = [list(zip(words)), list(zip(words, words[1:]))]
    counts = Counter(map(hash_to_bucket, sum(ngrams_by_size, [])))
    dense_features = [
        1.0,
        *(
            1 - len(set(ngrams)) / len(ngrams) if ngrams else 0.0
            for ngrams in ngrams_by_size
        ),
    ]
    hashed_features = {
        index: (count / counts.total()) ** 0.5 for index, count in counts.items()
    }
    return hashed_features | dict(enumerate(dense_features, 2**features.hash_bits))


def test_scores_match_reference_training_with_one_partition_per_learner(spark):
    rng = random.Random(2)
    ftrl = FtrlOptimizer()
    num_learners = 4
    texts = [rng.choices("abcdefg"[n % 2 :], k=n % 9) for n in range(60)]
    vectors, z, n = (
        [reference_features(words, SMALL_FEATURES) for words in texts],
        Counter(),
        Counter(),
    )

    def compute_weight(z: float, n: float) -> float:
        return -math.copysign(max(abs(z) - ftrl.l1, 0), z) / (
            (ftrl.beta + n**0.5) / ftrl.alpha + ftrl.l2
        )

    def predict(vector: dict, z: Counter, n: Counter) -> float:
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(z[index], n[index]) * value
                    for index, value in vector.items()
                )
            )
        )

    hashed_ids = rows(spark.range(60).select(xxhash64("id"), "id"))
    for _ in range(2):
        states = [(z.copy(), n.copy()) for _ in range(num_learners)]
        for id_hash, doc_id in hashed_ids:
            z, n = states[id_hash % num_learners]
            error = predict(vectors[doc_id], z, n) - doc_id % 2
            for index, value in vectors[doc_id].items():
                squared_grad_sum = n[index] + (error * value) ** 2
                z[index] += error * value - (
                    squared_grad_sum**0.5 - n[index] ** 0.5
                ) / ftrl.alpha * compute_weight(z[index], n[index])
                n[index] = squared_grad_sum
        means = (
            [
                sum(state[index] for state in row) / num_learners
                for index in range(SMALL_FEATURES.size)
            ]
            for row in zip(*states)
        )
        z, n = (Counter(dict(enumerate(row))) for row in means)

    docs_df = make_documents(spark, texts)
    labels_df = frame(
        spark, LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(60)]
    )
    scored = rows(
        classifier.train(
            docs_df, labels_df, SMALL_FEATURES, epochs=2, learners=num_learners
        ).score(docs_df),
        "doc_id",
        "score",
    )
    assert [value for _, value in scored] == pytest.approx(
        [predict(vector, z, n) for vector in vectors]
    )
    assignments_df = classifier._prepare_examples(
        docs_df, labels_df, SMALL_FEATURES, num_learners, 60
    ).select("learner", spark_partition_id())
    assert set(rows(assignments_df)) == {
        (learner, learner) for learner in range(num_learners)
    }


def test_scores_are_independent_of_held_out_labels_language_and_source(spark, tmp_path):
    def compute_scores(
        data_dir: str, flip_condition: str, lang_expr: str
    ) -> list[tuple]:
        docs_df = make_documents(spark, [f"w{n % 2} x{n}" for n in range(40)])
        docs_df.selectExpr(
            "*", f"{lang_expr} AS lang", f"{lang_expr} AS source"
        ).write.parquet(f"{data_dir}/documents.parquet")
        docs_df.selectExpr(
            "doc_id", f"(doc_id + int({flip_condition})) % 2 AS quality"
        ).write.parquet(f"{data_dir}/labels.parquet")
        return rows(queries.quality_scores(spark, data_dir))

    baseline = compute_scores(f"{tmp_path}/before", "false", "'en'")
    assert any(held_out for _, held_out, _, _ in baseline)
    assert (
        compute_scores(
            f"{tmp_path}/after", "crc32(string(doc_id)) % 5 = 0", "string(doc_id % 2)"
        )
        == baseline
    )


def test_train_respects_max_examples(spark):
    docs_df = make_documents(spark, [f"w{n}" for n in range(40)])
    labels_df = frame(spark, LABEL_SCHEMA, [(n, 1) for n in range(40)])
    model = classifier.train(
        docs_df, labels_df, ftrl=FtrlOptimizer(l1=0), epochs=1, max_examples=7
    )
    assert np.count_nonzero(model.weights[: 2**model.features.hash_bits]) == 7


def test_feature_hasher_does_not_truncate_long_text():
    base_vector, extended_vector = SMALL_FEATURES.vectors(
        pa.array(["a b " * 200_000, "a b " * 200_000 + "end"])
    )
    assert len(extended_vector[0]) == len(base_vector[0]) + 2


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    input_rows = [
        (1, "good"),
        (1, "good"),
        (2, "bad"),
        (None, "good"),
        (3, None),
        (4, ""),
        (5, "unknown"),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, input_rows), "score", "label"
    )
    labels_df = with_conflicting_columns(
        frame(
            spark,
            LABEL_SCHEMA,
            [(1, 1), (1, 1), (2, 0), (None, 0), (3, 0), (3, 1), (5, None), (9, 1)],
        )
    )
    scored = (
        classifier.train(docs_df, labels_df, SMALL_FEATURES, epochs=1)
        .score(docs_df)
        .toArrow()
    )
    scores = dict(rows(scored, "doc_id", "score"))
    assert scored.num_rows == len(input_rows)
    assert (
        0
        < scores[2]
        < scores[3]
        == scores[4]
        == scores[5]
        < scores[1]
        == scores[None]
        < 1
    )
    assert_conflicting_columns_preserved(scored)


def test_scores_are_one_half_with_empty_training_set(spark):
    model = classifier.train(
        make_documents(spark, []),
        frame(spark, LABEL_SCHEMA, []),
        SMALL_FEATURES,
        epochs=1,
    )
    assert rows(model.score(make_documents(spark, ["any text"])), "score") == [(0.5,)]
    assert rows(model.score(make_documents(spark, []))) == []


def test_model_save_load_round_trip(spark, tmp_path):
    features = classifier.NgramFeatureHasher(max_words=3, hash_bits=6)
    model = classifier.QualityModel(
        features, np.random.default_rng(0).normal(size=features.size)
    )
    model.save(spark, str(tmp_path / "model"))
    loaded = classifier.QualityModel.load(spark, str(tmp_path / "model"))
    assert loaded.features == features
    assert np.array_equal(loaded.weights, model.weights)
