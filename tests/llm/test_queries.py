"""Test the queries against reference SQL or held-out labels, and the pipeline end to end."""

import re

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pricetrail.llm import duckdb_sql, queries
from pricetrail.llm.__main__ import main
from pricetrail.sources.exports import read_table
from tests.conftest import sample_data_dir
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    apply_random_edits,
    export,
    create_df,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_table, row_multiset, run_sql, values

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"

REFERENCE_SQL = {
    queries.exact_dedup: duckdb_sql.EXACT_DUPLICATE_GROUPS,
    queries.jaccard_join: duckdb_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.warc_archive: duckdb_sql.ARCHIVED_PAGES,
    queries.quality_rules: duckdb_sql.QUALITY_FILTER_RESULTS,
    queries.url_filters: duckdb_sql.URL_FILTER_RESULTS,
}


@pytest.fixture
def odd_tables(spark, tmp_path) -> str:
    pages = [
        (doc_id, text and f"x://{text[:9]}.org/", text)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    return export(
        tmp_path,
        documents=table(EDGE_CASE_DOCUMENTS, DOCUMENTS_SCHEMA),
        pages=table(pages, PAGES_SCHEMA),
    )


@pytest.mark.parametrize("tables", ["larger_tables", "odd_tables"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_result_matches_sql(request, spark, query, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_same_table(
        query(spark, tables_dir).toArrow(), run_sql(REFERENCE_SQL[query], tables_dir)
    )


@pytest.mark.parametrize("query", [queries.quality_rules, queries.source_mixing])
def test_query_plan_has_no_python_operators(spark, sample_tables, capsys, query):
    query(spark, sample_tables).explain()
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", capsys.readouterr().out)


@pytest.mark.parametrize(
    "query",
    [
        queries.sequence_packing,
        queries.html_extraction,
        queries.quality_rules,
        queries.url_filters,
    ],
)
def test_query_plan_has_no_shuffle(spark, sample_tables, capsys, query):
    query(spark, sample_tables).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_html_extraction_keeps_article_text_and_strips_markup(spark, sample_tables):
    pages = read_table(spark, sample_tables, "pages").select("page_id", "html")
    for page in (
        queries.html_extraction(spark, sample_tables).join(pages, "page_id").collect()
    ):
        assert not re.search(r"</?(p|div|li)\b|track\(|margin:", page.text)
        assert all(word in page.text for word in re.findall(r"<p>(\w+)", page.html))


def test_toxicity_scores_are_accurate_and_calibrated_on_held_out_fold(spark):
    tables_dir = sample_data_dir("sf0.1")
    scored_df = (
        queries.toxicity_scores(spark, tables_dir).where("held_out").drop("evidence")
    )
    held_out = scored_df.join(
        read_table(spark, tables_dir, "labels"), "doc_id"
    ).toPandas()
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives >= 0.9 * held_out.toxic.sum()
        and true_positives >= 0.9 * held_out.predicted.sum()
    )
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)


def test_each_pipeline_stage_outputs_expected_documents(spark, tmp_path):
    original = generate_text(1, 400)
    texts = {
        1: original,
        2: original,
        3: apply_random_edits(original, 1, 2),
        4: "too short",
        5: None,
    }
    rows = [(doc_id, text, "large") for doc_id, text in texts.items()]
    rows += [
        (6, generate_text(2, 400), "large"),
        *[(7, generate_text(3, 50), None)] * 2,
    ]
    docs = with_clashing_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert output_df.dtypes == docs.dtypes
        docs = output_df
        ids_by_stage.append(values(docs, "doc_id"))
    assert ids_by_stage[:3] == [[1, 2, 3, 6, 7, 7], [2, 3, 6, 7], [2, 6, 7]]
    assert ids_by_stage[3].count(7) == 3 and set(ids_by_stage[3]) <= {2, 6, 7}

    pieces = corpus_pipeline.run(
        spark, export(tmp_path, documents=table(rows, DOCUMENTS_SCHEMA))
    )
    assert values(pieces.where("start = 0"), "doc_id") == ids_by_stage[3]


def test_pipeline_handles_edge_cases_and_empty_input(
    spark, odd_tables, tmp_path_factory
):
    packed_df = corpus_pipeline.run(spark, odd_tables).where("start = 0")
    assert values(packed_df, "doc_id") == [None, 6, 6, 7]
    empty_tables = export(
        tmp_path_factory.mktemp("empty"), documents=table([], DOCUMENTS_SCHEMA)
    )
    assert corpus_pipeline.run(spark, empty_tables).isEmpty()


def test_cli_writes_query_result(spark, odd_tables, tmp_path):
    main(["url_filters", odd_tables, str(tmp_path / "verdicts")])
    output_rows = pq.read_table(tmp_path / "verdicts").to_pylist()
    assert row_multiset(row.values() for row in output_rows) == row_multiset(
        queries.url_filters(spark, odd_tables)
    )
