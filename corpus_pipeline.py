"""Build a training mix from raw documents: filter, deduplicate, decontaminate, scrub PII and mix.

Each stage takes the output of the previous one. All but the last preserve the input columns,
whatever their names. Every stage processes full texts of any length, accepts null ids, and returns
an empty DataFrame for empty input.

    spark-submit --conf spark.portolan.pseudonymSecret=... corpus_pipeline.py DATA OUTPUT
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.corpus import store
from portolan.llm.decontamination import decontaminate
from portolan.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    measure_sizes,
    plan_mix,
)
from portolan.llm.near_duplicates import drop_near_duplicates
from portolan.llm.pseudonyms import scrub_documents
from portolan.llm.quality_rules import filter_by_quality
from portolan.llm.queries import (
    PSEUDONYM_SECRET_CONF,
    SOURCE_WEIGHTS,
    get_pseudonym_key,
    read_corpus,
)
from portolan.session import build_session
from portolan.sources.scratch import release_tables, run_step


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group, with null ids sorted last.

    Null and empty texts never match other documents and are kept. Duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the benchmark in ``sf_dir`` from each text.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    return _refresh_n_chars(
        decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII using the key configured for the session.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    return _refresh_n_chars(scrub_documents(docs, get_pseudonym_key(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, adding ``copy_no``.

    Null and empty texts are dropped. Duplicate rows count once, and null counts as its own source.
    """
    sizes = measure_sizes(docs)
    return apply_mix(
        docs, plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", cut_benchmark_passages),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    After each write, the stage's scratch tables and the previous stage's output are released.
    """
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs, docs = docs, run_step(lambda: store(stage(spark, docs, sf_dir)))
        release_tables(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a data directory and write the training mix to a new Parquet directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = build_session()
    if not spark.conf.get(PSEUDONYM_SECRET_CONF, None):
        parser.error(
            f"set {PSEUDONYM_SECRET_CONF}, or anyone could undo the pseudonyms"
        )
    run(spark, args.data).write.parquet(args.output)


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the updated text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))


if __name__ == "__main__":
    main()
