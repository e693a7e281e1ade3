import re

import pytest

from econlake import cli, schemas
from econlake.operators import silver
from econlake.sources.inputs import read_input
from tests.support import data_dir, frame, rows


@pytest.fixture
def run(spark, lake):
    def run(*args: str, inputs: str | None = None) -> int:
        return cli.main(
            [*args, "--lake", lake.root, *(["--inputs", inputs] if inputs else [])],
            spark,
        )

    return run


def test_refresh_and_downstream_jobs_end_to_end(run, lake):
    inputs = data_dir("sf0.001")
    refresh_args = ("refresh", "--offline", "--run-id", "june")
    assert (
        run(
            *refresh_args,
            "--stop-before",
            "embed",
            "--start-year",
            "2020",
            inputs=inputs,
        )
        == 0
    )
    assert not lake.vectors.exists()
    assert run(*refresh_args, inputs=inputs) == 0
    assert rows(lake.star().facts(), "year")[0] == (2020,)

    assert (
        run(
            "index-corpus",
            "--offline",
            "--chunk-size",
            "200",
            "--overlap",
            "20",
            inputs=inputs,
        )
        == 0
    )
    assert rows(lake.chunks.read(), "char_count")[-1] <= (200,)
    assert (
        run("compact") == run("build-index") == run("export", "--schema", "mart") == 0
    )
    assert (
        lake.vectors.read().count()
        == lake.chunks.read().count() + lake.star().dim_indicators.count()
    )
    assert lake.serving_store("mart").read("dim_dates").count() == 81

    assert run("serve", "--schema", "mart", inputs=inputs) == 0
    assert rows(lake.table("responses/timeseries").read(), "year")[0] == (2020,)
    assert run("answer", "--offline", "--schema", "mart", inputs=inputs) == 0
    assert not lake.answers.read().isEmpty()
    for kind in ("unified", "chunks", "indexed-chunks"):
        assert run("search", "--offline", "--kind", kind, inputs=inputs) == 0
        assert rows(lake.table("responses/search").read(), "rank")[0] == (1,)


def test_initial_merge_preserves_existing_bronze_rows(run, lake):
    inputs = data_dir("sf0.001")
    assert run("merge-fetch", inputs=inputs) == 0
    assert (
        read_input(lake.spark, inputs, "bronze_observations")
        .exceptAll(lake.observations.read())
        .isEmpty()
    )
    assert rows(silver.observations(lake.observations.read())) == rows(
        lake.silver.read()
    )


def test_stub_model_requires_offline_flag(run, lake):
    with pytest.raises(ValueError, match="offline"):
        run("embed", "indicators", inputs=data_dir("sf0.001"))
    assert not lake.vectors.exists()


def test_search_embeds_query_when_embedding_is_missing(spark, run, lake, tmp_path):
    indicators = [
        {"indicator_code": "A", "indicator_name": "Wool exports"},
        {"indicator_code": "B", "indicator_name": "Barley yield"},
    ]
    lake.indicators.replace(frame(spark, schemas.INDICATOR_CATALOG, indicators))
    searches = frame(
        spark,
        schemas.SEARCH_REQUESTS,
        [{"query_id": 1, "q": "yields of barley", "max_hits": 1}, {"query_id": 2}],
    )
    searches.write.parquet(str(tmp_path / "search_requests.parquet"))
    assert (
        run("embed", "indicators", "--offline")
        == run("search", "--offline", inputs=str(tmp_path))
        == 0
    )
    assert rows(lake.table("responses/search").read(), "indicator_code", "source") == [
        ("B", "semantic")
    ]
    assert rows(lake.side_output("invalid_searches").read(), "query_id") == [(2,)]


def test_browse_combines_text_search_filters_and_pagination(spark, run, lake, capsys):
    indicators = [
        ("A1", "Wool", "Trade"),
        ("A2", "WOOD", "Trade"),
        ("A3", "Wool", None),
        ("A4", None, "Trade"),
    ]
    columns = ("indicator_code", "indicator_name", "category")
    lake.indicators.replace(
        frame(
            spark,
            schemas.INDICATOR_CATALOG,
            [dict(zip(columns, row)) for row in indicators],
        )
    )
    assert (
        run(
            "browse",
            "--text",
            "woo_",
            "--category",
            "Trade",
            "--page",
            "2",
            "--page-size",
            "1",
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert re.findall(r"A\d", stdout) == ["A2"] and "2 indicators match" in stdout
    for invalid_args in (("--page", "0"), ("--page-size", "101")):
        with pytest.raises(ValueError, match="page"):
            run("browse", *invalid_args)


def test_failed_data_quality_check_returns_nonzero_exit_code(spark, run, lake):
    lake.observations.replace(frame(spark, schemas.OBSERVATIONS, [{"year": 2020}]))
    assert run("check") == 1


def test_missing_table_raises_file_not_found(run):
    with pytest.raises(FileNotFoundError, match="indicator_catalog"):
        run("prune-vectors")


def test_query_writes_result_table(run, lake):
    assert run("query", "dim_countries", inputs=data_dir("sf0.001")) == 0
    assert (
        lake.table("results/dim_countries").read().columns
        == schemas.DIM_COUNTRIES.names
    )


def test_text_search_requires_index_and_excludes_withdrawn_reports(
    spark, run, lake, tmp_path
):
    chunks = [
        {"chunk_id": f"{doc_id}_0000", "doc_id": doc_id, "text": "Wool prices"}
        for doc_id in "12"
    ]
    lake.chunks.replace(frame(spark, schemas.CHUNKS, chunks))
    searches = frame(spark, schemas.SEARCH_REQUESTS, [{"query_id": 1, "q": "wool"}])
    searches.write.parquet(str(tmp_path / "search_requests.parquet"))
    (tmp_path / "ids.txt").write_text("1\n")
    with pytest.raises(FileNotFoundError, match="index-texts"):
        run("find", "chunks", inputs=str(tmp_path))
    assert (
        run("index-texts", "chunks")
        == run("withdraw", "--ids", str(tmp_path / "ids.txt"))
        == run("compact")
        == 0
    )
    assert run("find", "chunks", inputs=str(tmp_path)) == 0
    assert rows(lake.table("responses/find").read()) == [(1, 1, 1, "2_0000")]
    lake.vectors.replace(frame(spark, schemas.VECTORS, []))
    assert (
        run("search", "--kind", "fused-chunks", "--offline", inputs=str(tmp_path)) == 0
    )
    assert rows(lake.table("responses/search").read(), "rank", "chunk_id") == [
        (1, "2_0000")
    ]
