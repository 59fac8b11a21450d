"""Tests for all corpus queries and pipeline stages on sample, empty and synthetic edge-case data."""

import pyarrow as pa
import pytest

import corpus_pipeline
from shoppulse.llm import queries, queries_sql
from shoppulse.llm.__main__ import main
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    random_words,
    split,
    table,
    write_tables,
)
from tests.support import assert_same, sort_rows, rows_of, run_sql

STATEMENTS = {
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.rule_verdicts: queries_sql.TEXT_METRICS,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}
PER_DOCUMENT = [
    queries.source_mix,
    *STATEMENTS,
    queries.predicted_languages,
    queries.masked_scores,
    queries.tokens_by_line,
    queries.quality_scores,
    queries.aligned_tokens,
]
STAGES = [stage for _, stage in corpus_pipeline.STAGES]
CONFLICTING_COLUMNS = [
    "text_key",
    "kept",
    "n_words",
    "removed",
    "row",
    "doc",
    "result",
    "size",
    "part",
    "a.b",
]


def _name(function) -> str:
    return function.__name__


def make_edge_case_tables(extra_rows: list[tuple]) -> dict[str, pa.Table]:
    long_text = " ".join(random_words("long", 30_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} end",
        "z" * 100_000,
        "la " * 5000,
    ]
    rows = [
        (n, text, ["en", None][n % 2], ["s", "t", None][n % 3])
        for n, text in enumerate(texts)
    ]
    tables = {
        "documents": table(
            "documents", [*rows, (-(2**63), "x"), (2**63 - 1, "x"), *extra_rows]
        ),
        "labels": table(
            "labels", [(0, 0, 0), (3, 1, None), (3, 0, 1), (14, 1, 0), (None, 1, 1)]
        ),
        "benchmark": table(
            "benchmark", [(10, "X"), (9, "x"), (1, long_text[:200]), (2, None), (3, "")]
        ),
        "conversations": table(
            "conversations", [(1, 0, "user", text) for text in texts]
        ),
    }
    for name in CONFLICTING_COLUMNS:
        tables = {
            key: t.append_column(name, [["mine"] * len(t)]) for key, t in tables.items()
        }
    return tables


@pytest.fixture(scope="module")
def folders(tmp_path_factory, sample_tables):
    invalid_id_rows = [
        (3, "x", None, "s"),
        (3, "another text"),
        (None, "x"),
        (None, None),
    ]
    datasets = {
        "odd texts": make_edge_case_tables([]),
        "odd ids": make_edge_case_tables(invalid_id_rows),
        "empty": {
            name: rows.slice(0, 0) for name, rows in make_edge_case_tables([]).items()
        },
    }
    data_dirs = {
        key: write_tables(tmp_path_factory.mktemp("llm"), t)
        for key, t in datasets.items()
    }
    return {"sample": str(sample_tables / "sf0.01"), **data_dirs}


@pytest.mark.parametrize("kind", ["sample", "odd texts"])
@pytest.mark.parametrize("query", STATEMENTS, ids=_name)
def test_matches_sql(query, kind, folders, side_by_side):
    def check(spark, query, kind):
        expected = run_sql(folders[kind], STATEMENTS[query])
        assert_same(
            query(spark, folders[kind]).select(*expected.column_names), expected
        )

    side_by_side(check)


@pytest.mark.parametrize("kind", ["odd ids", "empty"])
@pytest.mark.parametrize("query", PER_DOCUMENT, ids=_name)
def test_returns_one_result_per_input_row(query, kind, folders, side_by_side):
    def check(spark, query, kind):
        ids = query(spark, folders[kind]).toArrow().select(["doc_id"])
        assert rows_of(ids) == rows_of(
            run_sql(folders[kind], "SELECT doc_id FROM documents")
        )

    side_by_side(check)


@pytest.mark.parametrize(("kind", "turns"), [("odd texts", 18), ("empty", 0)])
def test_every_turn_is_rendered(spark, folders, kind, turns):
    perspectives = queries.chat_perspectives(spark, folders[kind]).collect()
    assert sum(row.n_turns for row in perspectives) == turns


@pytest.mark.parametrize(("kind", "nodes"), [("odd texts", 19), ("empty", 0)])
def test_single_conversation_forms_one_prefix_tree_path(spark, folders, kind, nodes):
    depths = queries.shared_prefixes(spark, folders[kind]).select("depth", "n_leaves")
    assert rows_of(depths) == [(depth, 1) for depth in range(nodes)]


@pytest.mark.parametrize("kind", ["odd ids", "empty"])
@pytest.mark.parametrize("stage", STAGES, ids=_name)
def test_stage_handles_edge_cases_and_preserves_columns(
    stage, kind, folders, side_by_side
):
    def check(spark, stage, kind):
        docs = queries.read_table(spark, folders[kind], "documents")
        result = stage(spark, docs, folders[kind]).toArrow()
        assert (len(result) == 0) == (kind == "empty")
        if stage is not STAGES[-1]:
            assert result.column_names == docs.columns
            assert set(rows_of(result.select(CONFLICTING_COLUMNS))) <= {
                ("mine",) * len(CONFLICTING_COLUMNS)
            }

    side_by_side(check)


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.near_duplicate_groups], ids=_name
)
def test_materialized_steps_survive_executor_data_loss(
    forgetful_spark, sample_tables, query
):
    data_dir = sample_tables / "sf0.001"
    assert_same(
        query(forgetful_spark, str(data_dir)), run_sql(data_dir, STATEMENTS[query])
    )


def test_cli_lists_and_runs_queries(spark, folders, tmp_path, capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in PER_DOCUMENT)
    main(
        [
            "chat_perspectives",
            "--data-dir",
            folders["odd texts"],
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() > 0


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = [random_words(n, 120) for n in range(60)]
    benchmark_item = random_words("item", 30)
    texts = clean + [
        [f"{word}$$$" for word in random_words(-n, 120)] for n in range(1, 21)
    ]
    texts += [
        clean[0],
        replace_words(clean[1], [50], 0),
        random_words("own", 60) + clean[2][:60],
    ]
    texts += [random_words("leak", 90) + benchmark_item]
    rows = [(n, " ".join(words), "en", "only") for n, words in enumerate(texts)]
    tables = {
        "documents": table("documents", rows),
        "labels": table("labels", [(n, int(n < 60), 0) for n in range(0, 80, 2)]),
        "benchmark": table("benchmark", [(1, " ".join(benchmark_item))]),
    }
    output_df = corpus_pipeline.run(spark, write_tables(tmp_path, tables))
    words = {}
    for doc_id, _, text in sort_rows(
        output_df.select("doc_id", "first_token", "text").collect()
    ):
        words.setdefault(doc_id, []).extend(split(text))
    assert words == {**dict(enumerate(clean)), 82: random_words("own", 60)}
