"""Test each pipeline stage, and the full pipeline on sample, edge-case and empty tables."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from skyetl.llm import queries
from skyetl.runtime import materialize
from tests.llm.corpus import (
    assert_preserves_other_columns,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_simhash import reference_fingerprint, reference_clusters

SOURCED_DOCS_SCHEMA = "doc_id long, text string, source string"


def collect_stage_output(stage, spark, rows: list[tuple], corpus_dir: str) -> Counter:
    input_df = materialize(
        with_conflicting_columns(create_df(spark, rows, SOURCED_DOCS_SCHEMA))
    )
    output_df = materialize(stage(spark, input_df, corpus_dir))
    assert_preserves_other_columns(
        output_df,
        *(("row_number", "shard", "slot") if stage is corpus_pipeline.shard else ()),
    )
    return Counter(map(tuple, output_df.select("doc_id", "text", "source").collect()))


def test_each_stage_processes_previous_stage_output(spark, sample_corpus):
    documents_df = spark.read.parquet(f"{sample_corpus}/documents.parquet")
    stage_df = input_df = with_conflicting_columns(documents_df).withColumn(
        "row", lit(1)
    )
    rows_by_id = {row.doc_id: row for row in input_df.collect()}
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_df = materialize(stage(spark, stage_df, sample_corpus))
        rows = stage_df.collect()
        ids_by_stage[name] = Counter(row.doc_id for row in rows)
        if name != "sharding":
            assert stage_df.columns == input_df.columns and all(
                row == rows_by_id[row.doc_id] for row in rows
            )

    def collect_ids(query, condition: str) -> set[int]:
        return {
            row.doc_id
            for row in query(spark, sample_corpus).filter(condition).collect()
        }

    assert ids_by_stage["toxicity"] == Counter(
        collect_ids(queries.toxicity_scores, "predicted = 0")
    )
    min_id_by_fingerprint = {
        reference_fingerprint(rows_by_id[doc_id].text): doc_id
        for doc_id in sorted(ids_by_stage["toxicity"], reverse=True)
    }
    clusters = reference_clusters({*min_id_by_fingerprint}, 2)
    contaminated_ids = collect_ids(queries.benchmark_overlap, "contaminated")
    assert ids_by_stage["near_duplicates"] == Counter(
        min(map(min_id_by_fingerprint.get, cluster)) for cluster in clusters
    )
    assert ids_by_stage["decontamination"] == Counter(
        {*ids_by_stage["near_duplicates"]} - contaminated_ids
    )
    assert (
        len(rows_by_id)
        > len(ids_by_stage["toxicity"])
        > len(ids_by_stage["near_duplicates"])
        > len(ids_by_stage["decontamination"])
    )
    assert {*ids_by_stage["mixing"]} < {*ids_by_stage["decontamination"]} and {
        *ids_by_stage["mixing"].values()
    } == {1, 2}
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]


def test_pipeline_handles_edge_case_and_empty_tables(
    spark, odd_corpus, empty_corpus, tmp_path
):
    corpus_pipeline.main(["--input", odd_corpus, "--output", str(tmp_path / "shards")])
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert rows and sorted((row.slot, row.shard) for row in rows) == [
        divmod(position, 24) for position in range(len(rows))
    ]
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_empty_input_when_other_tables_are_populated(
    spark, sample_corpus, name
):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, create_df(spark, [], SOURCED_DOCS_SCHEMA), sample_corpus
    ).isEmpty()


def test_toxicity_drops_long_docs_with_toxic_suffix_and_keeps_blank_docs(
    spark, tmp_path
):
    # The insults are nonsense words made up for this test.
    rng = random.Random(12)
    insults = "grubnik slorfish snargle"
    labelled_rows = [
        (doc_id, generate_text(rng, 40, 50) + f" {insults}" * (doc_id < 40), "a")
        for doc_id in range(200)
    ]
    labels_df = create_df(
        spark,
        [(doc_id, int(doc_id < 40)) for doc_id in range(200)],
        "doc_id long, toxic int",
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    long_text = generate_text(rng, 30_000, 50)
    clean_rows = [
        *labelled_rows[40:],
        (300, None, None),
        (None, "", "a"),
        *[(301, long_text, None)] * 2,
    ]
    toxic_rows = [
        *labelled_rows[:40],
        (None, insults, None),
        *[(302, long_text + f" {insults}" * 3, "a")] * 2,
    ]
    assert collect_stage_output(
        corpus_pipeline.drop_toxic, spark, clean_rows + toxic_rows, str(tmp_path)
    ) == Counter(clean_rows)


def test_deduplication_keeps_one_row_for_blanks_duplicates_and_ties(
    spark, empty_corpus
):
    rng = random.Random(13)
    long_text = generate_text(rng, 30_000)
    short_text = generate_text(rng, 60)
    unique_rows = [(1, None, None), (4, long_text, "a"), (None, short_text, None)]
    duplicate_rows = [
        (2, "", "a"),
        (None, " ", "a"),
        (None, long_text, "b"),
        (5, long_text.upper(), "a"),
        *unique_rows,
    ]
    assert collect_stage_output(
        corpus_pipeline.drop_near_duplicates,
        spark,
        unique_rows + duplicate_rows,
        empty_corpus,
    ) == Counter(unique_rows)


def test_decontamination_drops_long_docs_with_benchmark_suffix_and_keeps_blank_docs(
    spark, odd_corpus
):
    long_text = generate_text(random.Random(14), 30_000)
    clean_rows = [(1, None, None), (None, "", "a"), *[(2, long_text, None)] * 2]
    contaminated_rows = [
        (None, "Short one", None),
        *[(2, f"{long_text} short, one", "a")] * 2,
    ]
    assert collect_stage_output(
        corpus_pipeline.drop_contaminated,
        spark,
        clean_rows + contaminated_rows,
        odd_corpus,
    ) == Counter(clean_rows)


def test_mixing_treats_null_as_a_source_and_drops_sources_without_words(
    spark, empty_corpus
):
    # Source "a" has half the words and is capped at two copies, leaving one copy for the null source.
    upsampled_rows = [
        (None, "w " * 15_000, "a"),
        (None, "w " * 15_000, "a"),
        (1, None, "a"),
    ]
    null_source_rows = [(1, "v " * 30_000, None), (2, "", None)]
    dropped_rows = [(3, " ", "b")]
    assert collect_stage_output(
        corpus_pipeline.mix,
        spark,
        upsampled_rows + null_source_rows + dropped_rows,
        empty_corpus,
    ) == Counter(2 * upsampled_rows + null_source_rows)


def test_sharding_preserves_all_rows(spark, empty_corpus):
    rows = [*[(None, None, None)] * 3, (1, "", "a"), *[(1, "w " * 30_000, None)] * 2]
    assert collect_stage_output(
        corpus_pipeline.shard, spark, rows, empty_corpus
    ) == Counter(rows)
