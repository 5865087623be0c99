"""Build training shards from ``documents``: filter, deduplicate, decontaminate, mix and shuffle.

Each stage takes the session, the previous stage's output and the input directory, which contains
``documents``, ``labels`` and ``benchmark``. All stages but the last preserve their input columns, regardless
of name. Every stage processes long texts without truncation and returns an empty table for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from skyetl.llm import decontamination, mixing, recipe, sharding, simhash, toxicity
from skyetl.llm.columns import all_columns
from skyetl.runtime import build_session, materialize, own_scratch, new_scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _pack_row_with_inputs(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's inputs and pack all columns into a ``row`` struct so its output cannot overwrite them."""
    return docs.select(*input_cols, struct(*all_columns(docs)).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fitted on the training labels.

    Scoring uses only the text, so duplicate rows get the same result and nulls in other columns have no
    effect. Null and empty texts are kept. If no toxic label matches a document, all rows are kept.
    """
    model = toxicity.fit_toxicity(docs, recipe.read_training_labels(spark, sf_dir))
    scored_df = toxicity.score_toxicity(_pack_row_with_inputs(docs, "text"), model)
    return scored_df.filter(col("score") < recipe.TOXICITY_THRESHOLD).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null and blank texts form a single group. Null ids sort last. If several rows tie for the
    smallest id, including exact duplicates, only one is kept.
    """
    return simhash.drop_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage, since the surrounding text tends to leak the answer.

    Matching uses only the text, so duplicate rows get the same result and nulls in other columns have no
    effect. Null and empty texts are kept. If the benchmark contains no words, all rows are kept.
    """
    benchmark_df = recipe.read_table(spark, sf_dir, "benchmark")
    flagged_df = decontamination.find_contamination(
        _pack_row_with_inputs(docs, "text"), benchmark_df, recipe.BENCHMARK_WINDOW
    )
    return flagged_df.filter(~col("contaminated")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document is dropped, kept or repeated with the same id.

    Null is a valid source and id. Null and blank texts count as zero words and are sampled at roughly their
    source's rate; a source with only such texts is dropped. Duplicate rows each get the same number of copies.
    """
    packed_df = _pack_row_with_inputs(docs, "doc_id", "text", "source")
    mixed_df = mixing.mix_sources(
        packed_df, recipe.SOURCE_WEIGHTS, recipe.MIX_SHARE, recipe.MAX_COPIES
    )
    return mixing.explode_copies(mixed_df).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``, overwriting any input columns with those names.

    Every row gets a unique slot, including duplicates and rows with null or empty values.
    """
    return sharding.assign_shards(docs, recipe.NUM_SHARDS)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def _run_and_persist_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], sf_dir: str
) -> DataFrame:
    """Run the stages and materialize the last one's output, then delete its intermediate input and scratch tables."""
    *upstream_stages, (name, stage) = stages
    path = new_scratch_path(spark, name)
    with own_scratch(spark):
        docs = (
            _run_and_persist_stages(spark, upstream_stages, sf_dir)
            if upstream_stages
            else recipe.read_table(spark, sf_dir, "documents")
        )
        return materialize(stage(spark, docs, sf_dir), path)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet in the shared folder."""
    return _run_and_persist_stages(spark, STAGES, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one folder per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    with own_scratch(spark):
        sharding.write_shards(run(spark, args.input), args.output)


if __name__ == "__main__":
    main()
