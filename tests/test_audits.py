import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, concat, lit, lower

from econlake import schemas
from econlake.operators import history, profiles, quality
from tests.builders import make_bronze
from tests.support import at, make_catalogs, frame, rows


@pytest.mark.parametrize(
    "hot_rows, slice_seconds", [(1, 1), (225, 600), (1, 86_400), (10_000, 600)]
)
def test_revision_history_is_independent_of_time_slicing(
    spark, hot_rows, slice_seconds
):
    rng = random.Random(slice_seconds)
    loads = {
        (code, at(1) + timedelta(minutes=minute)): [
            rng.choice([None, 1.0, 1.0, 2.0]) for _ in range(rng.randint(1, 2))
        ]
        for code in (None, "AAA", "BBB")
        for minute in sorted(rng.sample(range(400), 150))
    }
    expected = []
    for code in (None, "AAA", "BBB"):
        timeline = [
            (ts, max(filter(None, values), default=None))
            for (country, ts), values in loads.items()
            if country == code
        ]
        runs = [
            (value, [ts for ts, _ in run])
            for value, run in groupby(timeline, key=lambda load: load[1])
        ]
        end_times = [times[0] for _, times in runs[1:]] + [None]
        expected += [
            (code, n, value, times[0], end, len(times))
            for n, ((value, times), end) in enumerate(zip(runs, end_times), 1)
        ]
    observations = [
        {"country_code": code, "ingested_at": ts, "value": value}
        for (code, ts), values in loads.items()
        for value in values
    ]
    revisions = history.build_revision_history(
        make_bronze(spark, *observations), hot_rows, slice_seconds
    )
    assert rows(revisions.drop("indicator_code", "year")) == expected


def test_as_of_cutoff_is_inclusive(spark):
    bronze = make_bronze(
        spark,
        {"year": 2001, "ingested_at": at(5), "value": None},
        {"year": 2001, "ingested_at": at(6)},
        {"year": 2002, "ingested_at": at(6)},
        {"year": 2003, "value": None},
        {"year": 2003, "value": -4.0},
    )
    comparison = history.compare_facts_as_of(
        bronze, make_catalogs(spark, ["AAA"], ["GVO"]), at(5)
    )
    assert [row[2:] for row in rows(comparison)] == [
        (2001, True, None, 1.0, True),
        (2002, False, None, 1.0, False),
        (2003, True, -4.0, -4.0, False),
    ]


def test_run_log_groups_by_utc_month(spark):
    bronze = make_bronze(
        spark,
        {"ingested_at": at(31, 23, 59)},
        {"ingested_at": at(1, month=2), "country_code": "aaa"},
    )
    assert [
        (month.month, new_keys)
        for month, new_keys in rows(
            history.build_run_log(bronze), "run_month", "new_keys"
        )
    ] == [(1, 1), (2, 0)]


def test_chunk_integrity_across_index_blocks(spark):
    def make_chunks(doc_id, indexes, total):
        return [
            (f"{doc_id}_{index or 0:04d}", doc_id, index, total, "𝛽é", 2, "api")
            for index in indexes
        ]

    chunks = [
        *make_chunks("a", range(128), 128),
        *make_chunks("b", [0, 0, 63, 64, 65, 200], 65),
        *make_chunks("c", [None, -1, 12345], None),
        *make_chunks("d", [2**31 - 2], 2**31 - 1),
        ("e_0", "e", 0, 1, None, 0, "api"),
        *make_chunks(None, [0], 1),
    ]
    assert rows(quality.chunk_integrity(frame(spark, schemas.CHUNKS, chunks))) == [
        ("a", 128, 128, 0, 0, 0, 0, True),
        ("b", 6, 65, 62, 3, 0, 0, False),
        ("c", 3, 0, 0, 3, 2, 0, False),
        ("d", 1, 2**31 - 1, 2**31 - 2, 0, 0, 0, False),
        ("e", 1, 1, 0, 0, 1, 1, False),
    ]


def test_distinct_estimates_beyond_sketch_size_ignore_duplicates_and_case(spark):
    observations = spark.range(200_000).select(
        lit("AAA").alias("country_code"),
        concat(lit("I"), col("id") % 50_000).alias("indicator_code"),
        (col("id") / 50_000).cast("int").alias("year"),
    )
    bronze = observations.unionByName(
        frame(spark, schemas.OBSERVATIONS, []), allowMissingColumns=True
    )
    duplicated = (
        bronze.withColumn("indicator_code", lower("indicator_code"))
        .union(bronze)
        .repartition(5)
    )
    (baseline,), (with_duplicates,) = rows(
        profiles.estimate_distinct_counts(bronze)
    ), rows(profiles.estimate_distinct_counts(duplicated))
    assert (
        baseline[2:]
        == with_duplicates[2:]
        == pytest.approx((50_000, 200_000), rel=0.05)
    )
