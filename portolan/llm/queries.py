"""Queries that run the corpus operators on a data directory and summarize results per document.

The directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality, toxic), ``conversations`` (conv_id, turn, role, text) and
``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from portolan.llm.chat import audit_examples, expand_replies
from portolan.llm.collocations import mine_collocations
from portolan.llm.corpus import DOCUMENT_KEY, document_key, store
from portolan.llm.decontamination import find_contamination
from portolan.llm.exact_duplicates import find_exact_duplicates
from portolan.llm.language_models import PpmModel, WordModel
from portolan.llm.mixing import assign_cyclic_weights, measure_sizes, plan_mix
from portolan.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from portolan.llm.pseudonyms import pseudonymize
from portolan.llm.quality_rules import score_quality, compute_text_metrics
from portolan.llm.repeats import remove_repeats
from portolan.llm.site_quality import QualityClassifier, score_site_quality
from portolan.llm.toxicity import ToxicityModel, score_toxicity
from portolan.llm.unit_scores import score_texts
from portolan.llm.whitening import Whitening, is_valid_vector
from portolan.operators.sizing import array_literal

PSEUDONYM_SECRET_CONF = "spark.portolan.pseudonymSecret"
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7
GRID_STEPS = 256


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonym key, or warn and fall back to a public key for testing only."""
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_SECRET_CONF} is not set; anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return key or "trial"


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matched items."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return find_contamination(
        docs, read_corpus(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def chat_digests(
    spark: SparkSession, data_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Return digests of each conversation's turns and replies, read back from its examples.

    ``extra_turns`` are formatted together with the turns from the data directory.
    """
    turns = read_corpus(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    turns = turns if extra_turns is None else turns.unionByName(extra_turns)
    return audit_examples(expand_replies(turns, keep_unanswered=True))


def site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, using its source as host and language as path."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    classifier = QualityClassifier.train(docs, labels)
    return score_site_quality(docs, classifier, F.col("source"), F.col("lang"))


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the number of PII values replaced."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    pseudonymized_df = pseudonymize(docs, get_pseudonym_key(spark))
    return pseudonymized_df.selectExpr(
        "doc_id", "text", "bigint(size(pii_kinds)) AS n_replaced"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and word models, holding out 1 fold of 7."""
    is_held_out = _assign_fold(7) == 2
    docs = read_corpus(spark, data_dir).select(*document_key(), "doc_id", "text")
    train_df = docs.filter(~is_held_out)
    word_model = WordModel.train(train_df)
    word_scores = score_texts(docs, word_model).selectExpr(
        *DOCUMENT_KEY,
        "n_units AS n_tokens",
        "n_seen AS n_known",
        "log10_prob AS base_score",
    )
    byte_scores = score_texts(docs, PpmModel.train(train_df))
    return byte_scores.join(
        word_scores.dropDuplicates(DOCUMENT_KEY), DOCUMENT_KEY
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(word_model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        F.col("log10_prob").alias("score"),
        F.expr("-log10_prob / log10(2) / n_units AS bits_per_byte"),
    )


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics and its result under the quality rules."""
    metrics_df = compute_text_metrics(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).drop("text")
    return score_quality(metrics_df).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality_probability"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    sizes_df = measure_sizes(read_corpus(spark, data_dir))
    return plan_mix(
        sizes_df, assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all repeated spans of 100 bytes or more."""
    cleaned_df = remove_repeats(read_corpus(spark, data_dir).select("doc_id", "text"))
    return cleaned_df.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0L) AS n_bytes",
        "reduce(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(coalesce(kept_bytes, X''), 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out a third of the labels."""
    is_held_out = _assign_fold(3) == 1
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    return score_toxicity(
        docs, ToxicityModel.train(docs, labels.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.expr("bigint(size(passages)) AS n_passages"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at similarity 0.8 on four-word shingles."""
    groups_df = find_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words=4)
    )
    return groups_df.drop(*DOCUMENT_KEY)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group. The document with the largest id is kept."""
    digest = "sha2(coalesce(text, ''), 256) AS text_sha256"
    groups_df = find_exact_duplicates(
        read_corpus(spark, data_dir).selectExpr("doc_id", "text", digest)
    )
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two or three words for each language."""
    return mine_collocations(read_corpus(spark, data_dir)).selectExpr(
        *(
            "lang",
            "rank",
            "phrase",
            "count AS a",
            "left_count AS l",
            "right_count AS r",
        ),
        *("total AS n", "score", "left_extensions", "right_extensions"),
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 4
) -> DataFrame:
    """Return each embedding's leading whitened components, fitted on distinct quantized vectors."""
    point_expr = (
        f"transform(embedding, entry -> floor({GRID_STEPS} * double(entry))) AS point"
    )
    valid_df = read_corpus(spark, data_dir, "embeddings").filter(
        is_valid_vector("embedding")
    )
    points_df = valid_df.selectExpr("vec_id", point_expr)
    train_df = store(points_df.select("point").distinct())
    model = Whitening.fit(train_df, "point", components)
    deviation = _scaled_squared_distance(
        train_df.filter(F.size("point") == len(model.mean)), model.rows
    )
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return (
        model.transform(points_df, "point")
        .select("vec_id", deviation.alias("deviation"), "whitened")
        .select("vec_id", "deviation", F.posexplode_outer("whitened"))
        .filter("pos IS NOT NULL")
        .select(
            "vec_id",
            F.expr("pos + 1 AS component"),
            F.lit(model.rows).cast("bigint").alias("n"),
            "deviation",
            F.expr("col AS whitened"),
            F.get(explained, "pos").alias("explained"),
            F.lit(model.identity_error(train_df, "point")).alias("identity_error"),
        )
    )


def _scaled_squared_distance(train_df: DataFrame, n_rows: int) -> Column:
    """Return the squared distance of ``n_rows * point`` from the training sum; null on overflow."""
    sums_df = (
        train_df.select(F.posexplode("point")).groupBy("pos").agg(F.try_sum("col"))
    )
    sums = array_literal([total for _, total in sorted(sums_df.collect())], LongType())
    n, zero = F.lit(n_rows), F.lit(0).cast("bigint")
    diffs = F.zip_with(
        "point", sums, lambda x, total: F.try_subtract(F.try_multiply(x, n), total)
    )
    return F.reduce(
        diffs, zero, lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff))
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign each document a deterministic fold by hashing its id. Null ids go to fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % n_folds
