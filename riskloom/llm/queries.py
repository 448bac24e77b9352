"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    transform,
    when,
)

from riskloom.llm.corpus import read_table
from riskloom.llm.decontamination import detect_contamination
from riskloom.llm.linking import SimilarityRule
from riskloom.llm.mixing import MixPlan, SourceMixer
from riskloom.llm.near_duplicates import find_near_duplicate_groups
from riskloom.llm.pii import detect_pii, fit_without_annotations
from riskloom.llm.pii_patterns import PATTERN_KINDS
from riskloom.llm.quality import QualityModel, fit_quality_model, score_quality
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.token_files import read_token_files, write_token_files
from riskloom.llm.url_filter import ALLOW, BLOCK, classify_urls, pattern_rule, site_rule
from riskloom.llm.vocabularies import tokenizer_path
from riskloom.operators.lookup import lookup_join
from riskloom.sources.literals import create_local_df
from riskloom.sources.scratch import scratch_path
from riskloom.sources.sizes import MeasuredTable

SITE_RULES = (
    site_rule(BLOCK, "net", "/"),
    site_rule(ALLOW, "example.net", "/en/"),
    site_rule(BLOCK, "example.com", "/de/"),
    site_rule(ALLOW, "org", "/fr/"),
)
# Gambling, adult, pharmacy, spam and advertising hosts, and pages that contain no prose.
URL_BLOCKLIST = """
    ||casino- ||casino. -casino. -bets. ||poker. ||adult- ||porn. ||xxx. -pills. ||spam-
    ||ads- ||ads. ||adserver. ||tracker. /wp-admin/ /wp-login.php /cgi-bin/ /cart^ /checkout^
    ^sessionid= /banners/*.gif .exe| .apk|
""".split()
SOURCE_WEIGHTS = (5, 2, 1)
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site ``rule``, else by a ``pattern``."""
    rules = [*SITE_RULES, *map(pattern_rule, URL_BLOCKLIST)]
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    is_site_rule = col("rule").isin([rule.name for rule in SITE_RULES])
    return classified.select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("pattern"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The 20% ``held_out`` split is excluded from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(documents, train_quality_model(spark, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-based matches."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    detections = detect_pii(documents, fit_without_annotations(documents))
    pattern_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    documents = read_table(spark, data_dir, "documents")
    return detect_contamination(documents, read_table(spark, data_dir, "benchmark"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read the files back and return their index."""
    documents = read_table(spark, data_dir, "documents")
    return round_trip_token_files(documents, scratch_path(spark, "tokens"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with at least 85% similarity on 3-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        documents, SimilarityRule(shingle_words=3, percent=85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    mixer = SourceMixer(read_table(spark, data_dir, "documents"))
    plan = plan_weighted_mix(mixer)
    sources = [
        (name, size, plan.targets[name]) for name, size in mixer.source_sizes.items()
    ]
    totals = create_local_df(
        spark, sources, "source string, source_size long, target double"
    )
    joined = lookup_join(
        mixer.copies(plan), MeasuredTable(totals), ["source"], null_safe=True
    )
    return joined.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    documents = read_table(spark, data_dir, "documents")
    counts = count_tokens(documents, tokenizer_path(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding the held-out split."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def plan_weighted_mix(mixer: SourceMixer) -> MixPlan:
    """Plan a mix that weights the sources in order by cycling through ``SOURCE_WEIGHTS``."""
    return mixer.plan(
        dict(zip(mixer.source_sizes, cycle(SOURCE_WEIGHTS))), max_copies=3
    )


def round_trip_token_files(documents: DataFrame, path: str) -> DataFrame:
    """Write token files to ``path``; return each document's offset and checksum as read back."""
    write_token_files(documents, path, tokenizer_path(TRAINING_TOKENIZER), END_ID)
    stored = read_token_files(documents.sparkSession, path, as_bytes=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 5 <=> 0")
