"""Predefined queries that run each operator on a directory of corpus tables.

The tables are ``documents``, ``pages``, ``benchmark`` and ``labels``. Where a query's result, or
its leading columns, can be expressed in DuckDB SQL, the reference SQL follows the function.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.batches import limit_arrow_batches
from footfall.llm.decontamination import find_contamination
from footfall.llm.exact_dedup import find_exact_duplicates
from footfall.llm.html_extraction import (
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from footfall.llm.id_digests import digest_ids
from footfall.llm.language_id import fit_language_model, identify_languages
from footfall.llm.line_dedup import remove_repeated_blocks
from footfall.llm.lm_scoring import score_documents
from footfall.llm.merkle import audit_copy
from footfall.llm.mixing import (
    balance_draws,
    count_copies,
    assign_cyclic_weights,
    compute_repetition_rates,
    compute_source_sizes,
    count_words,
)
from footfall.llm.near_dedup import find_near_duplicates
from footfall.llm.prefix_trie import build_trie
from footfall.llm.quality import fit_quality_model, score_quality
from footfall.llm.secret_scan import GENERIC_RULES, find_secrets
from footfall.llm.url_filters import extract_url_aliases, filter_urls
from footfall.sources import load_table
from footfall.sources.scratch import materialize

# Standard mix settings: weights assigned cyclically to sources, target size as a multiple of the
# corpus size, and maximum repetitions per source.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_REPETITIONS = 2

# Standard URL rules as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_LOWER_TEXT_SQL = """
translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""


def load_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a corpus table, limiting the session's Arrow batches for sending long texts to Python."""
    limit_arrow_batches(spark)
    return load_table(spark, folder, name)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string mod ``n_folds`` is ``fold``; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` in words, materialized to avoid recounting."""
    return materialize(
        docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    )


def compute_standard_mix_rates(sizes: DataFrame) -> DataFrame:
    """Compute the repetition rates and balanced draws for the standard mix.

    ``sizes`` is the output of :func:`compute_document_sizes`.
    """
    size = F.col("size")
    weighted = assign_cyclic_weights(compute_source_sizes(sizes, size), SOURCE_WEIGHTS)
    return balance_draws(
        sizes, size, compute_repetition_rates(weighted, MIX_SCALE, MAX_REPETITIONS)
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, using weights trained on pages with article markup."""
    pages = load_corpus_table(spark, sf_dir, "pages")
    weights = fit_token_weights(label_by_markup(pages))
    return extract_main_text(pages, weights).select("page_id", "url", "text", "n_chars")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    sizes = compute_document_sizes(load_corpus_table(spark, sf_dir, "documents"))
    copy_counts = count_copies(sizes, compute_standard_mix_rates(sizes))
    sampled_words = (F.col("size") * F.col("n_copies")).alias("taken")
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "n_copies"
    )


SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER filled, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER filled, 0)) AS level
    FROM sources
    WINDOW filled AS (ORDER BY source_size / weight, source
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, size, source_size,
       least(weight * (SELECT max(level) FROM levels), 2 * source_size)::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels of two thirds of the ids."""
    docs, labels = (
        load_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(1, 3)
    scored = score_quality(docs, fit_quality_model(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    docs, benchmark = (
        load_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    contamination = find_contamination(docs, benchmark)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS (
    SELECT * EXCLUDE (text),
           regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME FROM benchmark)
), windows AS (
    SELECT DISTINCT item_id, words[i : i + n - 1] AS phrase, array_to_string(phrase, ' ') AS spelt
    FROM (SELECT *, least(len(words), 13) AS n, unnest(range(1, len(words) - n + 2)) AS i
          FROM texts WHERE doc_id IS NULL AND len(words) > 0)
), wanted AS (
    SELECT doc_id, item_id, phrase, unnest(phrase) AS word, unnest(range(len(phrase))) AS step
    FROM (SELECT doc_id, array_to_string(words, ' ') AS whole FROM texts)
    JOIN windows ON contains(whole, spelt)
), occurrences AS (
    SELECT doc_id, item_id, unnest(list(place)) AS place
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    JOIN wanted USING (doc_id, word)
    GROUP BY doc_id, item_id, phrase, place - step HAVING count(*) = len(phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM occurrences GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL"""


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's verdict under the standard URL rules and the pages' declared aliases."""
    pages = load_corpus_table(spark, sf_dir, "pages")
    rule_structs = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    rules = (
        spark.range(1).select(F.inline(rule_structs)).toDF("verdict", "host", "path")
    )
    verdicts = filter_urls(pages, rules, extract_url_aliases(pages))
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


URL_RULES_SQL = f"""
WITH rules(verdict, domain, prefix) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id, {_LOWER_TEXT_SQL} AS host, path
    FROM (SELECT page_id, regexp_extract(url, '://([^/?#]*)', 1) AS text,
                 coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
          FROM pages)
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL"""


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicate documents, marking the largest id in each group as kept."""
    return find_exact_duplicates(
        load_corpus_table(spark, sf_dir, "documents"), keep="largest"
    )


EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWER_TEXT_SQL} AS content FROM documents)
WINDOW copies AS (PARTITION BY content)"""


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on the ``lang`` of three quarters of the ids."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def unrepeated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that appear in an earlier document."""
    docs = load_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_blocks(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood with language models trained on six sevenths of the ids."""
    scores = score_documents(
        load_corpus_table(spark, sf_dir, "documents"), training=~in_fold(2, 7)
    )
    return scores.select(
        "doc_id", (~F.col("training")).alias("held_out"), *scores.columns[2:]
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over five-word shingles."""
    return find_near_duplicates(
        load_corpus_table(spark, sf_dir, "documents"), percent=85
    )


def build_shared_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each prefix trie node with a digest of the ids of conversations that end there."""
    nodes, ends = build_trie(turns, conversations)
    node_key = ["conv_id", "depth"]
    nodes_with_digests = nodes.join(
        digest_ids(ends, node_key, "member", "ends_sha256"), node_key, "left"
    )
    return nodes_with_digests.select(
        *nodes.drop("n_words").columns,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        "n_words",
    )


def audit_manifest(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """Return each document's Merkle manifest entry and whether it is unchanged in ``copy``."""
    siblings = F.transform(
        "proof", lambda step: F.concat(step["before"], step["after"])
    )
    proof_digest = F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256")
    audited = audit_copy(docs, copy)
    return audited.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and digests of generic ones.

    ``base_sha256`` covers the full match spans, and ``values_sha256`` only the spans to be masked.
    """
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column, start_field: str = "start") -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s[start_field], s["end"])
        )
        return F.array_join(spans, ",")

    return find_secrets(load_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.sha2(format_spans(filter_by_kind(*generic_kinds), "value_start"), 256).alias(
            "values_sha256"
        ),
    )


SECRET_COUNTS_SQL = r"""
SELECT doc_id,
       len([v FOR v IN regexp_extract_all(plain, '(?i)(password|passwd|secret|token|api_?key)'
           || '["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2) IF length(v) >= 6]) AS n_assign,
       len(regexp_extract_all(plain, 'AKIA[A-Z0-9]{16,}')) AS n_access,
       len(regexp_extract_all(plain, '[0-9a-f]{24,}')) AS n_hex
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[^\x00-\x7F]', '?', 'g') AS plain
      FROM documents)"""
