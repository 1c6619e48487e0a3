from collections import Counter

import corpus_pipeline
from flowscope.llm.storage import store
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_takes_effect_and_handles_edge_case_rows(spark, table):
    footer = "\nshare this note here"
    long_text = generate_text(50, 3000)
    rows = [
        (doc_id, generate_text(doc_id, 50) + footer, "en", "news")
        for doc_id in (10, 11, 12)
    ]
    rows += [(doc_id, generate_text(40, 50), "en", "news") for doc_id in (20, 21, 22)]
    rows += [(30, long_text, "en", "books"), (31, f"so {long_text}", "en", "web")]
    rows += [(40, "1 + 2", "en", "web")]
    docs_df = with_conflicting_columns(
        table(DOCUMENT_COLUMNS, [*EDGE_CASE_DOCUMENTS, *rows])
    )

    outputs = [docs_df.collect()]
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = store(stage(spark, docs_df, "unused"))
        outputs.append(docs_df.collect())
    raw, identified, cleaned, deduplicated, mixed, encoded = (
        Counter(row.doc_id for row in output) for output in outputs
    )
    assert raw - identified == Counter([1, 2, 3, 40])
    assert identified - cleaned == Counter([21, 22])
    assert [row.doc_id for row in outputs[2] if row.text.endswith(footer)] == [10]
    assert cleaned - deduplicated == Counter([5, None, 31])
    assert mixed[10] == 3 and set(mixed) <= set(deduplicated)
    assert encoded == mixed and all(row.decodes_to_text for row in outputs[-1])


def test_tokenize_has_small_plan_with_one_python_node(spark, documents):
    tokens_df = corpus_pipeline.tokenize(
        spark, store(documents(["one text", None])), "unused"
    )
    plan = get_physical_plan(tokens_df)
    plan_length = len(plan)
    n_python_nodes = plan.count("ArrowEvalPython (")
    assert plan_length < 10_000 and n_python_nodes == 1
    assert [row.decodes_to_text for row in tokens_df.collect()] == [True, True]


def test_empty_corpus_produces_empty_mixture(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
