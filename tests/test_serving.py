from pyspark.sql.functions import col, when

from econlake import schemas
from econlake.operators import browsing, serving
from econlake.operators.ranking import with_row_number
from tests.builders import FACT_SCHEMA
from tests.support import frame, rows


def make_requests(spark, *requests: dict):
    return frame(
        spark,
        schemas.SERVING_REQUESTS,
        [{"request_id": n} | request for n, request in enumerate(requests)],
    )


def make_facts(spark):
    fact_keys = [
        (country, code, year)
        for country in ("AAA", "BBB")
        for code in ("B", "a")
        for year in (2001, 2003, 2004)
    ]
    return frame(spark, FACT_SCHEMA, [(*key, None, "api") for key in fact_keys])


def test_timeseries_deduplicates_years_and_matches_codes_exactly(spark):
    valid_df, invalid_df = serving.check_series_requests(
        make_requests(
            spark,
            {
                "code": "AAA",
                "indicator_codes": ["a", None, "B", "a"],
                "years": [2004, None, 2004],
            },
            {"code": "AAA", "indicator_codes": ["B"], "years": []},
            {"code": "AAA", "indicator_codes": ["B"], "years": [None]},
            {"code": "aaa", "indicator_codes": ["B"]},
            {"code": "AA", "indicator_codes": ["B"]},
            {"code": "AAA", "indicator_codes": []},
            {"code": "AAA"},
        )
    )
    assert rows(invalid_df, "request_id", "reason") == [
        (4, "bad_country"),
        (5, "no_indicators"),
        (6, "no_indicators"),
    ]
    assert rows(
        serving.timeseries(valid_df, make_facts(spark)),
        "request_id",
        "position",
        "indicator_code",
        "year",
    ) == [
        (0, 1, "B", 2004),
        (0, 2, "a", 2004),
        (1, 1, "B", 2001),
        (1, 2, "B", 2003),
        (1, 3, "B", 2004),
    ]


def test_timeseries_handles_large_filter_lists(spark):
    request = {
        "code": "AAA",
        "indicator_codes": [*map(str, range(30_000)), "B"],
        "years": list(range(2002, 60_000)),
    }
    result_df = serving.timeseries(
        make_requests(spark, request, request | {"years": [1800]}), make_facts(spark)
    )
    assert rows(result_df, "request_id", "year") == [(0, 2003), (0, 2004)]


def test_range_page_can_span_multiple_series(spark):
    base_request = {"code": "all", "indicator_codes": ["a", "B", "B"]}
    requests_df = make_requests(
        spark,
        base_request | {"start_year": 2002, "page": 2, "page_size": 3},
        base_request | {"code": "BBB", "end_year": 2001},
        base_request | {"start_year": 2004, "end_year": 2001},
        base_request | {"page": 2**31 - 1, "page_size": 100},
        base_request | {"page_size": 101},
        base_request | {"code": None},
    )
    pages_df = serving.get_timeseries_range(
        serving.check_paging(requests_df).valid, make_facts(spark)
    )
    assert [row[:6] for row in rows(pages_df)] == [
        (0, 4, 8, "AAA", "a", 2004),
        (0, 5, 8, "BBB", "B", 2003),
        (0, 6, 8, "BBB", "B", 2004),
        (1, 1, 2, "BBB", "B", 2001),
        (1, 2, 2, "BBB", "a", 2001),
    ]


def test_empty_listing_page_includes_total_count(spark):
    catalog_df = frame(
        spark,
        "country_code string, region string, income_group string",
        [
            ("C", "North", "Low"),
            ("A", "North", None),
            ("B", None, "North"),
            ("D", "", "Low"),
        ],
    )
    requests_df = make_requests(
        spark,
        {"region": "", "page": 2, "page_size": 3},
        {"region": "North"},
        {"income_group": "North"},
        {"region": "North", "income_group": "Low", "page": 2**31 - 1},
        {"region": "north"},
        {"page": 0},
    )
    listing_df = serving.listing(
        serving.check_paging(requests_df).valid,
        catalog_df,
        ["country_code"],
        ["region", "income_group"],
    )
    assert rows(listing_df) == [
        (0, 4, 4, "D"),
        (1, 1, 2, "A"),
        (1, 2, 2, "C"),
        (2, 1, 1, "B"),
        (3, 0, 1, None),
        (4, 0, 0, None),
    ]


def test_row_numbers_are_contiguous_across_partitions_of_skewed_key(spark):
    group_key = when(col("id") < 600_000, "hot").otherwise("cold")
    numbered_df = with_row_number(
        spark.range(600_010).withColumn("kind", group_key).repartition(7), "kind", "id"
    )
    assert len(numbered_df.inputFiles()) > 1
    assert rows(numbered_df.groupBy("kind", col("position") - col("id")).count()) == [
        ("cold", -599_999, 10),
        ("hot", 1, 600_000),
    ]


def test_browsing_builds_all_pages_for_each_category_filter(spark):
    indicators = [
        ("A", "Wool", "Trade"),
        ("B", "wool", "Trade"),
        ("C", "Woollens", None),
        ("D", "Tin", "Trade"),
    ]
    columns = ("indicator_code", "indicator_name", "category")
    catalog_df = frame(
        spark,
        schemas.INDICATOR_CATALOG,
        [dict(zip(columns, row)) for row in indicators],
    )
    pages_df = browsing.build_all_pages(
        frame(spark, "query_id long, q string", [(1, "WOOL"), (2, "silk")]),
        catalog_df,
        2,
    )
    assert rows(
        pages_df, "query_id", "category", "page", "total", "indicator_codes"
    ) == [
        (1, "", 1, 3, ["A", "B"]),
        (1, "", 2, 3, ["C"]),
        (1, "Trade", 1, 2, ["A", "B"]),
        (2, "", 1, 0, []),
    ]
