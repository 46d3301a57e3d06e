"""Jobs that run each corpus operator on a full table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bool_and,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    sha2,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zeroifnull,
    zip_with,
)

from foldwise.llm.arc import convert_arc
from foldwise.llm.batches import sanitize_text
from foldwise.llm.kneser_ney import sample_documents, train_language_model
from foldwise.llm.lexical_search import build_postings, search
from foldwise.llm.mixing import round_robin_weights, plan_source_mix
from foldwise.llm.neighbours import find_nearest_neighbours
from foldwise.llm.packing import tokenize_and_chunk, pack_chunks
from foldwise.llm.page_differencing import extract_main_text
from foldwise.llm.perplexity import score_perplexity, threshold_by_language
from foldwise.llm.quality_rules import assess_quality, train_labeller
from foldwise.llm.secret_scan import DEFAULT_RULES, scan_secrets
from foldwise.llm.sharding import assign_shards
from foldwise.llm.simhash import find_near_duplicate_groups
from foldwise.llm.token_counts import count_tokens
from foldwise.llm.tokenizer_files import tokenizer_path
from foldwise.llm.warc import http_header, read_warc, resolve_revisits
from foldwise.llm.whitening import (
    fit_whitening,
    identity_error,
    is_valid_vector,
    whiten,
)
from foldwise.sources.tables import read_table
from foldwise.storage import new_scratch_path, store

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
COUNTING_TOKENIZER = "piece_bpe_32k.model"
# Per-record storage overhead: the length prefix that precedes the text.
RECORD_HEADER_BYTES = 8
# Scale factor and zero point for storing embeddings in fixed point.
FIXED_POINT_STEPS = 64
FIXED_POINT_ZERO = 1_000_000


def perplexity_filter(
    spark: SparkSession,
    data_dir: str,
    order: int = 3,
    keep_quantile: float = 0.9,
    training_share: float | None = None,
    max_training_bytes: int | None = None,
) -> DataFrame:
    """Score each document with a per-language Kneser-Ney model and keep those up to a perplexity quantile.

    Models are trained on all documents labelled high-quality and non-toxic. Thresholds are exact quantiles over
    the held-out documents. Training shuffles about 50 times the size of the training text. For a cheaper trial run,
    set ``training_share`` or ``max_training_bytes`` to train on a seeded sample of each language's distinct texts.
    """
    docs_df = read_table(spark, data_dir, "documents")
    is_clean = bool_and((col("quality") == 1) & (zeroifnull("toxic") == 0))
    clean_ids_df = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(is_clean.alias("sound"))
        .filter("sound")
    )
    train_df = sample_documents(
        docs_df,
        clean_ids_df,
        max_training_bytes,
        skip_copies=True,
        share=training_share,
    )
    return threshold_by_language(
        score_perplexity(docs_df, train_language_model(train_df, order)),
        keep_quantile,
        train_df,
    )


def source_mix(
    spark: SparkSession, data_dir: str, volume: float = MIX_VOLUME, seed: int = 0
) -> DataFrame:
    """Compute how many words to sample from each document, assigning source weights 5, 2 and 1 round-robin."""
    docs_df = read_table(spark, data_dir, "documents")
    mix_df = plan_source_mix(
        docs_df, round_robin_weights(SOURCE_WEIGHTS), volume, MAX_EPOCHS, seed=seed
    )
    return mix_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "shard",
        "quota",
        "copies",
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token training sequences and return each chunk's position."""
    docs_df = read_table(spark, data_dir, "documents")
    chunks_df = tokenize_and_chunk(
        docs_df,
        tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        SEPARATOR_ID,
    )
    return pack_chunks(chunks_df, SEQUENCE_TOKENS)


def line_quality(
    spark: SparkSession,
    data_dir: str,
    max_training_documents: int = 1500,
    lines_per_document: int | None = 12,
) -> DataFrame:
    """Return each document's repetition and symbol counts, fraction of content lines, and keep flag."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labeller = train_labeller(
        docs_df,
        read_table(spark, data_dir, "labels"),
        max_training_documents,
        lines_per_document,
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    n_boilerplate = F.size("boilerplate_lines").alias("n_boilerplate_lines")
    return assess_quality(docs_df, labeller).select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share", n_boilerplate
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's plaintext secret counts by kind, a hash of their spans, and all spans, encoded or not."""

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext_findings, lambda finding: finding.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_findings = F.filter(
        "secrets", lambda finding: F.size(finding.encodings) == 0
    )
    return scan_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *[count_findings(rule.kind) for rule in DEFAULT_RULES],
        sha2(format_spans(plaintext_findings), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing template boilerplate shared with neighbouring pages."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "partner_url", "n_lines", "n_shared_lines"
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 100, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose ID is divisible by ``query_every``."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df, embeddings_df.filter(col("vec_id") % query_every == 0), k
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    context_tokens: int = 4096,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the model's context window."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts_df = count_tokens(docs_df, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > context_tokens).alias("over_limit"),
    )


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Build a manifest with each document's size, checksum, shard and slot.

    ``law`` names the balance guarantee: shard row counts differ by at most one. Assignment depends on shard load
    as well as the key, so ``grown_shard`` (the assignment after adding a shard) is not guaranteed and is left null.
    """
    text_bytes = sanitize_text().cast("binary")
    size = (octet_length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size")
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id", size, crc32(text_bytes).alias("text_crc32")
    )
    sharded_df = assign_shards(
        records_df, shards, "doc_id", tie_break=["text_crc32", "size"]
    )
    balance_guarantee = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        *records_df.columns,
        balance_guarantee,
        "shard",
        "slot",
        grown_shard,
        "home_shard",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )


def convert_crawl(
    spark: SparkSession,
    arc_path: str,
    warc_dir: str | None = None,
    min_revisit_bytes: int = 1000,
    id_header: str = "X-Page-Id",
) -> DataFrame:
    """Convert a crawl from ARC to WARC and return its pages as read back from the new archives.

    Page IDs come from the HTTP header ``id_header``. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the highest ID is the response record, and the rest are revisits that refer to it.
    """
    warc_dir = warc_dir or new_scratch_path(spark, "warc")
    page_id = http_header(id_header).try_cast("long")
    convert_arc(spark, arc_path, warc_dir, min_revisit_bytes, precedence=page_id)
    pages_df = read_warc(spark, warc_dir).filter(
        col("record_type").isin("response", "revisit")
    )
    size = octet_length("payload").cast("long")
    metadata_cols = ["payload_digest", "record_type"]
    records_df = pages_df.select(
        page_id.alias("page_id"),
        size.alias("size"),
        *metadata_cols,
        "record_id",
        "refers_to",
        "intact",
    )
    return resolve_revisits(store(records_df), ["page_id", "size"]).select(
        "page_id",
        coalesce("original.size", "size").alias("payload_bytes"),
        *metadata_cols,
        col("original.page_id").alias("refers_to"),
        "intact",
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 32
) -> DataFrame:
    """Quantise valid embeddings to fixed point and project them onto the leading components with unit variance.

    ``deviation`` is the exact squared distance from the mean multiplied by the square of the vector count ``n``, or
    null if that overflows a long. ``identity_error`` is measured on the whitened vectors.
    """

    def to_fixed_point(value: Column) -> Column:
        return try_add(
            floor(value.cast("double") * FIXED_POINT_STEPS), lit(FIXED_POINT_ZERO)
        )

    embeddings_df = read_table(spark, data_dir, "embeddings").filter(
        is_valid_vector("embedding")
    )
    vectors_df = store(
        embeddings_df.select(
            "vec_id", transform("embedding", to_fixed_point).alias("x")
        )
    )
    whitening = fit_whitening(vectors_df, n_components, "x")
    vectors_df = vectors_df.filter(is_valid_vector("x", whitening.width))
    n = lit(whitening.moments.count).cast("long")
    sums = (
        vectors_df.select(posexplode("x")).groupBy("pos").agg(try_sum("col")).collect()
    )
    sums = lit([total for _, total in sorted(sums)]).cast("array<long>")
    scaled_diffs = zip_with(
        "x", sums, lambda value, total: try_subtract(try_multiply(n, value), total)
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
    whitened_df = store(
        whiten(vectors_df, whitening, "x").select(
            "vec_id", deviation.alias("deviation"), "whitened"
        )
    )
    return whitened_df.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(whitening.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        lit(identity_error(whitened_df)).alias("identity_error"),
    )


def benchmark_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents by BM25 score for each benchmark item, for contamination review."""
    postings = build_postings(read_table(spark, data_dir, "documents"))
    return search(postings, read_table(spark, data_dir, "benchmark"), k, "item_id")


JOBS = (
    perplexity_filter,
    source_mix,
    sequence_packing,
    line_quality,
    secret_report,
    page_main_text,
    embedding_neighbours,
    document_token_counts,
    shard_manifest,
    simhash_components,
    convert_crawl,
    whitened_embeddings,
    benchmark_search,
)
