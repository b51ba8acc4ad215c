"""End-to-end pipeline tests on the sample corpus with injected cases, edge cases and empty tables."""

import pytest
from pyspark.sql.functions import length, lit, raise_error

import corpus_pipeline
from cohortlens.llm import bpe
from cohortlens.llm.tables import read_corpus, materialize_to_parquet
from tests.llm.support import EDGE_CASE_TEXTS, read_rows, write_tables
from tests.support import collect_records, values


@pytest.fixture(scope="module")
def planted(sample, tmp_path_factory):
    """Write the sample corpus plus synthetic cases with negative ids, including a fake password."""
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(sample, "documents")}
    labels = [(row["doc_id"], row["quality"]) for row in read_rows(sample, "labels")]
    items = [(item["item_id"], item["text"]) for item in read_rows(sample, "benchmark")]
    good_texts = (texts[doc_id] for doc_id, quality in labels if quality)
    reversed_texts = (
        " ".join(t.split(" ")[::-1])
        for t in good_texts
        if 1_500 < len(t) < 2_000 and "=" not in t
    )
    clean = next(reversed_texts)
    contaminated = next(reversed_texts)
    with_secret = next(reversed_texts)
    cases = {
        -9: clean,
        -8: clean,
        -7: f"{clean} Thanks.",
        -6: clean.replace(" ", "$$$ "),
        -5: f"{contaminated} {max((text for _, text in items), key=len)}",
        -4: f'{with_secret} password = "Tr0ub4dor99"',
    }
    data_dir = tmp_path_factory.mktemp("planted")
    docs = (texts | cases).items()
    return write_tables(data_dir, documents=docs, labels=labels, benchmark=items), cases


def test_each_stage_handles_its_cases_and_preserves_schema(spark, planted):
    data_dir, cases = planted
    docs = read_corpus(spark, data_dir, "documents").withColumns(
        {"n_chars": length("text").cast("long"), "score": lit("mine")}
    )
    input_dtypes, remaining_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_to_parquet(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        remaining_ids.append(
            [doc_id for (doc_id,) in values(docs.filter("doc_id < 0"), "doc_id")]
        )
    assert remaining_ids == [[-9, -8, -7, -5, -4], [-9, -5, -4], [-9, -4], [-9, -4]]
    assert docs.filter("n_chars != length(text)").isEmpty()

    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert values(tokens.groupBy("round_trip").count()) == [(True, docs.count())]
    decoded = bpe.decode(tokens.filter("doc_id < 0"), bpe.load_ranks())
    assert values(decoded, "doc_id", "decoded") == [
        (-9, cases[-9].encode()),
        (-4, cases[-4].replace("Tr0ub4dor99", "[SECRET]").encode()),
    ]


def test_edge_case_rows_are_only_deduplicated_without_labels_or_benchmark(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, documents=[*enumerate(EDGE_CASE_TEXTS)] * 2 + [(None, "no id")]
    )
    expected = [(doc_id, True) for doc_id in (None, 0, *range(2, len(EDGE_CASE_TEXTS)))]
    assert (
        values(corpus_pipeline.run(spark, data_dir), "doc_id", "round_trip") == expected
    )


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert collect_records(corpus_pipeline.run(spark, write_tables(tmp_path))) == []


def test_restart_runs_only_stages_incomplete_for_current_input(
    spark, tmp_path, monkeypatch, capsys
):
    executed_stages, failing_stages = [], set()

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            executed_stages.append(doc_id)
            predicate = (
                raise_error("lost").isNull()
                if doc_id in failing_stages
                else docs.doc_id != doc_id
            )
            return docs.filter(predicate)

        return f"without_{doc_id}", stage

    def fail_at_second_stage(**options):
        failing_stages.add(1)
        with pytest.raises(Exception, match="lost"):
            corpus_pipeline.run(spark, source, target, **options)
        failing_stages.clear()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in range(3)]
    )
    source = write_tables(tmp_path, documents=enumerate("abcd"))
    target = str(tmp_path / "out")
    fail_at_second_stage()
    corpus_pipeline.main(["--source", source, "--target", target])
    assert capsys.readouterr().out.endswith("without_0 3\nwithout_1 2\nwithout_2 1\n")
    assert values(corpus_pipeline.run(spark, source, target)) == [(3, "d")]
    assert executed_stages == [0, 1, 1, 2]

    write_tables(tmp_path, documents=enumerate("wxyz"))
    fail_at_second_stage(rebuild=True)
    assert values(corpus_pipeline.run(spark, source, target)) == [(3, "z")]
    assert executed_stages == [0, 1, 1, 2] * 2
