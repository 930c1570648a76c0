"""Build training shards from raw documents: language ID, near-dedup, decontamination, mixing and sharding.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve the columns of ``docs``, regardless of their names, and return an empty result for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm import decontamination, language, mixing, sharding, simhash
from changelake.llm.columns import pack_columns, unpack_columns
from changelake.llm.queries import SHARDS, SOURCE_WEIGHTS, read_table
from changelake.session import build_session, get_shared_dir
from changelake.storage import folders

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a language score below ``MIN_LANGUAGE_SCORE``.

    The model is trained on documents with a non-null ``lang`` and applied to all documents.
    If there is no training data, every document containing a letter is kept.
    """
    model = language.train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    scored_df = language.identify_language(
        pack_columns(docs, text=F.col("text")), model
    )
    is_known = (F.col("lang_pred") != language.UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return unpack_columns(scored_df.where(is_known))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the lowest id. Null and empty texts form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Documents without words are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged_df = decontamination.find_contamination(
        pack_columns(docs, text=F.col("text")), benchmark
    )
    return unpack_columns(flagged_df.where(~F.col("contaminated")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero to three times. Null counts as its own source."""
    packed_df = pack_columns(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), text=F.col("text")
    )
    return unpack_columns(
        mixing.explode_copies(
            mixing.mix_sources(
                packed_df, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
            )
        )
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``size``, ``shard`` and ``slot`` columns. Each duplicate row gets its own slot."""
    return sharding.assign_shards(docs, SHARDS)


STAGES: list[Stage] = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final materialized result."""
    return _applied(spark, sf_dir, STAGES)


def write_corpus(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run all stages and write the result to the new directory ``output_dir``, partitioned by shard."""
    return sharding.write_shards(
        cut_into_shards(spark, _applied(spark, sf_dir, STAGES[:-1]), sf_dir), output_dir
    )


def _applied(spark: SparkSession, sf_dir: str, stages: Sequence[Stage]) -> DataFrame:
    """Run the stages, materializing each result in shared storage so executor loss doesn't recompute earlier stages."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in stages:
        stage_dir = folders.create_owned_dir(spark, get_shared_dir(spark))
        result = stage(spark, docs, sf_dir)
        result.write.parquet(folders.join_path(stage_dir, name))
        if previous_dir:
            folders.remove_owned_dir(spark, previous_dir)
        docs = spark.read.schema(result.schema).parquet(
            folders.join_path(stage_dir, name)
        )
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder of documents into training shards."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    arguments = parser.parse_args()
    write_corpus(build_session("corpus-pipeline"), arguments.corpus, arguments.output)
