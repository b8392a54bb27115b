"""Each corpus operator with its production settings, as a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``pages`` and ``conversations``. These
queries report on every row, mostly with hashes in place of the transformed text; call the operators
directly to get the text.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    regexp_replace,
    sha2,
    size,
    trim,
)

from gradeloom.llm import quality, url_filter, web_archives
from gradeloom.llm.conversations import repair_conversations, build_repair_report
from gradeloom.llm.exact_dedup import mark_exact_duplicates
from gradeloom.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    train_block_model,
)
from gradeloom.llm.jaccard_join import near_duplicate_groups
from gradeloom.llm.packing import pack_by_hilbert_curve
from gradeloom.llm.pseudo_likelihood import score_documents, train_masked_model
from gradeloom.llm.sentence_pieces import encode_and_verify
from gradeloom.llm.spelling_variants import group_spelling_variants, extract_words
from gradeloom.llm.substring_dedup import remove_repeated_passages
from gradeloom.llm.suffix_dedup import remove_duplicate_bytes
from gradeloom.llm.texts import WHITESPACE_PATTERN
from gradeloom.llm.url_filter import ALLOW, BLOCK, UrlRule
from gradeloom.workspace import new_unique_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def with_checksums(pieces_df: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed pieces so that readers can verify the token ids."""
    leading_cols = ["doc_id", "start", "length"]
    other_cols = [name for name in pieces_df.columns if name not in leading_cols]
    return pieces_df.select(
        *leading_cols, crc32("token_ids").alias("ids_crc32"), *other_cols
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 1,024-token training sequences."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces_df = pack_by_hilbert_curve(
        read_documents(spark, data_dir), tokenizer_path, 1024, end_id=0
    )
    return with_checksums(pieces_df).drop("token_ids")


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages, deduplicate the archives, then read them back and report on each page.

    Writes to ``captured`` and ``deduplicated`` under ``output``, by default a new shared directory.
    """
    output = output or new_unique_path(spark, "archives")
    captured = web_archives.write_archives(
        read_pages(spark, data_dir), f"{output}/captured"
    )
    archives = web_archives.deduplicate_archives(
        captured, f"{output}/deduplicated", min_bytes=100
    )
    return web_archives.resolve_revisits(web_archives.read_archives(archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model_path = get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_and_verify(read_documents(spark, data_dir), model_path).select(
        "doc_id",
        "piece_ids",
        coalesce(array_size("piece_ids"), lit(0)).cast("long").alias("n_pieces"),
        "round_trip",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.75 over five-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), 0.75, width=5, carry=["doc_id"]
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each document, which of the documents with identical text is retained."""
    marked_df = mark_exact_duplicates(read_documents(spark, data_dir), carry=["doc_id"])
    return marked_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each URL by rule, falling back to the quality of similar pages."""
    pages = read_pages(spark, data_dir)
    tree = url_filter.learn_templates(
        url_filter.label_by_quality(pages), bad=col("bad")
    )
    return url_filter.classify_urls(pages, tree, URL_RULES, carry=["page_id"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicated 35-word spans and hash the remaining text."""
    deduped_df = remove_repeated_passages(
        read_documents(spark, data_dir), window=35, carry=["doc_id"]
    )
    # The pattern skips single spaces, which saves one regex match per word.
    normalised_text = regexp_replace(
        "kept_text", rf"[\x09-\x0D]{WHITESPACE_PATTERN}*| {WHITESPACE_PATTERN}+", " "
    )
    kept_sha256 = sha2(coalesce(trim(normalised_text), lit("")), 256).alias(
        "kept_sha256"
    )
    return deduped_df.select("doc_id", "n_words", "n_removed", kept_sha256)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 200-byte spans and hash the remaining bytes."""
    deduped_df = remove_duplicate_bytes(
        read_documents(spark, data_dir), min_length=200, carry=["doc_id"]
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = read_documents(spark, data_dir)
    return score_documents(docs, train_masked_model(docs), carry=["doc_id"])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and whether it passes the standard policy."""
    return quality.build_quality_ledger(
        read_documents(spark, data_dir), carry=["doc_id"]
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE.keeps()).alias("base_failed"),
        quality.STANDARD.keeps().alias("kept"),
        "failed_bits",
        lit(quality.STANDARD.version).alias("policy"),
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's errors and the minimum-cost edits that make its turns alternate."""
    return build_repair_report(
        repair_conversations(read_conversations(spark, data_dir))
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the documents to the more frequent spelling it is a variant of, if any."""
    return group_spelling_variants(extract_words(read_documents(spark, data_dir)))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages that have article markup."""
    pages = read_pages(spark, data_dir)
    model = train_block_model(label_by_markup(pages))
    return extract_main_text(pages, model, carry=["page_id", "url"])
