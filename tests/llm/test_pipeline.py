import pytest
from tokenizers import Tokenizer

from corpus_pipeline import COLUMNS, PIPELINE_STAGES, run
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import table, collect_tuples, write_tables

BENCHMARK_QUESTION = generate_text(1000, 30)
# The email address is synthetic.
INJECTED_DOCS = {
    100: generate_text(100, 80, "dd"),
    101: None,
    102: generate_text(5, 105).upper(),
    103: generate_text(103, 3000),
    104: generate_text(103, 3000) + " kana",
    105: f"{generate_text(105, 100)} {BENCHMARK_QUESTION}",
    106: f"{generate_text(106, 1000)} {BENCHMARK_QUESTION}",
    107: f"{generate_text(107, 100)} someone@mail.example.com",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    languages = {n: "aa" if n % 2 else "bb" for n in range(60)}
    docs = [
        dict(doc_id=n, text=generate_text(n, 100 + n, lang), lang=lang)
        for n, lang in languages.items()
    ]
    docs += [dict(doc_id=n, text=text) for n, text in INJECTED_DOCS.items()]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        {"documents": docs, "benchmark": [dict(text=BENCHMARK_QUESTION)]},
    )


def test_pipeline_applies_every_stage(spark, corpus, plans):
    tokens_by_doc = dict(collect_tuples(run(spark, corpus), "doc_id", "ids"))
    reference = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    assert list(tokens_by_doc) == [*range(60), 103, 106, 107]
    assert tokens_by_doc[106] == reference.encode(INJECTED_DOCS[106]).ids
    assert "@" in reference.decode(
        tokens_by_doc[107]
    ) and "someone" not in reference.decode(tokens_by_doc[107])
    assert not plans.unscalable_steps()


@pytest.mark.parametrize(
    "number, kept",
    [
        (0, [None, 10, 10, 11]),
        (1, [0, 10, 11]),
        (2, [None, 0, 1, 2, 10, 10, 11]),
        (3, [None, 0, 1, 2, 10, 10, 11]),
        (4, [None, 0, 1, 2, 10, 10, 11]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, corpus, number, kept):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:3]),
        *[(10, generate_text(1, 50))] * 2,
        (11, generate_text(2, 200_000)),
        (None, generate_text(3, 50)),
    ]
    docs = table(
        spark,
        "documents",
        [
            dict(doc_id=doc_id, text=text, lang="aa" if doc_id else None)
            for doc_id, text in rows
        ],
    )
    stage = PIPELINE_STAGES[number][1]
    result = stage(
        spark,
        with_conflicting_columns(
            docs, "rejected", "component_id", "contaminated", "n_replaced", "ids"
        ),
        corpus,
    )
    assert [doc_id for (doc_id,) in collect_tuples(result, "doc_id")] == kept
    assert result.columns == COLUMNS or number == len(PIPELINE_STAGES) - 1
    assert stage(spark, table(spark, "documents", []), corpus).count() == 0
