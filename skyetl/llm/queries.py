"""Queries that run each corpus operator on a full input table with the production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from skyetl.files import work_folder
from skyetl.functions import alias_columns
from skyetl.llm import (
    decontamination,
    main_text,
    mixing,
    neighbours,
    recipe,
    sharding,
    simhash,
    substrings,
    toxicity,
    url_rules,
    warc_files,
    warc_records,
)
from skyetl.llm.columns import utf8_bytes
from skyetl.llm.recipe import read_table
from skyetl.runtime import materialize, new_scratch_path, get_shared_folder


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    docs = read_table(spark, folder, "documents")
    mixed_docs = mixing.mix_sources(
        docs,
        recipe.SOURCE_WEIGHTS,
        recipe.MIX_SHARE,
        recipe.MAX_COPIES,
        only=["doc_id", "source"],
    )
    return mixed_docs.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    docs = read_table(spark, folder, "documents")
    groups = simhash.find_near_duplicate_groups(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    verdicts = url_rules.apply_url_rules(
        read_table(spark, folder, "pages"),
        url_rules.build_rule_table(spark, recipe.URL_RULES),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap in words, with a count and digest of the matching items."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    item_columns = alias_columns(
        n_items=size("item_ids").cast("long"),
        items_sha256=sha2(array_join("item_ids", ","), 256),
    )
    overlaps = decontamination.find_contamination(
        docs, benchmark, recipe.BENCHMARK_WINDOW
    )
    return overlaps.select("doc_id", "n_words", "n_hit", *item_columns, "contaminated")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return main_text.extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to whole-file gzip WARC archives, normalise them, and read every page back via the index."""
    archive_path = new_scratch_path(spark, "warc")
    records = warc_records.build_page_records(
        read_table(spark, folder, "pages"), recipe.REVISIT_MIN_BYTES
    )
    with work_folder(spark, get_shared_folder(spark)) as work_dir:
        warc_records.write_whole_file_archives(records, f"{work_dir}/whole")
        warc_files.normalise_archives(spark, f"{work_dir}/whole", archive_path)
    return warc_records.extract_archived_pages(
        warc_files.fetch_records(warc_files.read_index(spark, archive_path))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    scored_docs = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, recipe.read_training_labels(spark, folder))
    )
    predicted = (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int")
    return scored_docs.select(
        "doc_id",
        *alias_columns(
            held_out=recipe.held_out(),
            score="score",
            predicted=predicted,
            n_passages=size("passages"),
        ),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest neighbours of every hundredth embedding, excluding self-matches."""
    embeddings = read_table(spark, folder, "embeddings")
    query_vectors = embeddings.filter(col("vec_id") % recipe.QUERY_STRIDE == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), query_vectors, recipe.NUM_NEIGHBOURS
    )


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum. Shards are balanced by row count."""
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        *alias_columns(
            size=length(utf8_bytes("text")).cast("long") + recipe.RECORD_HEADER_BYTES,
            text_crc32=crc32(utf8_bytes("text")),
        ),
    )
    return sharding.assign_shards(materialize(records), recipe.NUM_SHARDS).select(
        *records.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words passage deduplication removes from each document, and a digest of the remaining text."""
    deduplicated_docs = substrings.remove_repeated_passages(
        read_table(spark, folder, "documents"), recipe.PASSAGE_WORDS
    )
    return deduplicated_docs.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )
