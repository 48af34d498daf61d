"""Jobs that run each operator on a directory of corpus tables and return one compact row per document or piece.

When an operator's output is as large as the corpus, its job returns a digest instead, which is
enough to compare two runs. Call the operator directly to get the texts and tokens.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm import byte_bpe
from wardstat.llm.chat_format import format_chats
from wardstat.llm.embedding_dedup import link_similar_embeddings
from wardstat.llm.exact_search import top_inner_products
from wardstat.llm.filter_audit import (
    TEXT_FAILURE_COLUMNS,
    audit_filter_orders,
    flag_text_failures,
)
from wardstat.llm.html_examples import generate_example_pages
from wardstat.llm.html_extraction import extract_main_text, fit_block_classifier
from wardstat.llm.inputs import (
    BYTE_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    read_table,
    get_tokenizer_path,
)
from wardstat.llm.jaccard_join import link_near_duplicates
from wardstat.llm.packing import pack_documents
from wardstat.llm.prefix_trie import build_prefix_trie
from wardstat.llm.substring_dedup import remove_repeated_windows
from wardstat.llm.suffix_dedup import remove_repeated_bytes
from wardstat.llm.text_quality import (
    COUNT_COLUMNS,
    PERPLEXITY_COLUMNS,
    evaluate_quality,
)
from wardstat.llm.url_filter import classify_urls
from wardstat.llm.url_rules import UrlRule

# URL allowlist and blocklist for the crawl.
CRAWL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that also occur in an earlier document and return per-document statistics."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.octet_length("kept_bytes") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(get_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    return byte_bpe.decode(
        byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks), ranks
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, with the matching rule or terms."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), CRAWL_RULES)
    terms = F.array_join(F.concat("strict_terms", "soft_terms"), " ")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", terms.alias("terms")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    documents = read_table(spark, data_dir, "documents")
    return pack_documents(
        documents, get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    ).drop("ids")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a classifier trained on the library's example layouts."""
    pages = extract_main_text(
        read_table(spark, data_dir, "pages"),
        fit_block_classifier(generate_example_pages(spark)),
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and perplexities, and whether it passes the quality filter."""
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", *PERPLEXITY_COLUMNS
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count."""
    linked = link_near_duplicates(read_table(spark, data_dir, "documents"))
    return linked.select("doc_id", "class_id", "n_links", "kept")


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the conversations that are not a prefix of a longer one, with their loss spans as JSON."""
    return format_chats(read_table(spark, data_dir, "conversations")).withColumn(
        "loss_spans", F.to_json("loss_spans")
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component of near-duplicates with the same label."""
    linked = link_similar_embeddings(read_table(spark, data_dir, "embeddings"))
    return linked.select("vec_id", "n_links", "component_id", "kept")


def repeated_window_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word windows that occur more than once in the corpus and return per-document statistics."""
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, good and toxic documents removed per source for every ordering of five common filters (A to E)."""
    flagged = flag_text_failures(
        read_table(spark, data_dir, "documents"), keep=["source"]
    )
    labels_by_doc = read_table(spark, data_dir, "labels").groupBy("doc_id")
    label_flags = labels_by_doc.agg(
        F.expr("any(quality = 1) AS is_good"), F.expr("any(toxic = 1) AS is_toxic")
    )
    return audit_filter_orders(
        flagged.join(label_flags.hint("merge"), "doc_id", "left"),
        failures=dict(zip("ABCDE", map(F.col, TEXT_FAILURE_COLUMNS), strict=True)),
        part=F.col("source"),
        losses={"good_lost": F.col("is_good"), "toxic_lost": F.col("is_toxic")},
        separator="",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 100, k: int = 10
) -> DataFrame:
    """Run an exact top-k search over all vectors, querying with those whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings.filter(F.col("vec_id") % query_every == 0), embeddings, k
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, with its conversation count and the savings from sharing it."""
    return build_prefix_trie(read_table(spark, data_dir, "conversations")).report()
