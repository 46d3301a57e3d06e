"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Every stage takes the Spark session, the previous stage's output and the data directory. Each
result is checkpointed to Parquet and read back, so losing an executor never recomputes a stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from foldwise.llm import jobs
from foldwise.llm.mixing import round_robin_weights, plan_source_mix, repeat_documents
from foldwise.llm.packing import tokenize_and_chunk, pack_chunks
from foldwise.llm.quality_rules import assess_quality, train_labeller
from foldwise.llm.secret_scan import redact_secrets
from foldwise.llm.simhash import drop_near_duplicates
from foldwise.llm.tokenizer_files import tokenizer_path
from foldwise.sources.outputs import OutputWriter
from foldwise.sources.tables import read_table, fingerprint_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or mostly boilerplate.

    Rows with null or empty text and any extra columns are also dropped. Empty input produces empty output.
    """
    labeller = train_labeller(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return assess_quality(docs, labeller).filter("kept").select(*DOCUMENT_COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the document with the smallest ID in each near-duplicate group.

    Null and blank texts form a single group. Extra columns are dropped. Empty input produces empty output.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), jobs.SHINGLE_WORDS, jobs.MAX_HAMMING_DISTANCE
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask plaintext and encoded secrets, and recompute ``n_chars``.

    All rows are kept and null text stays null. Extra columns are dropped. Empty input produces empty output.
    """
    return (
        redact_secrets(docs)
        .withColumn("n_chars", length("text").cast("long"))
        .select(*DOCUMENT_COLUMNS)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each whole document zero, one or two times.

    Blank documents and extra columns are dropped. Null is a separate source. Empty input produces empty output.
    """
    plan = plan_source_mix(
        docs, round_robin_weights(jobs.SOURCE_WEIGHTS), jobs.MIX_VOLUME, jobs.MAX_EPOCHS
    )
    return repeat_documents(plan).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk each document and pack the chunks into training sequences. Repeated documents are packed each time.

    Null text yields one separator-only chunk. Only ``doc_id`` is passed through. Empty input produces no chunks.
    """
    chunks = tokenize_and_chunk(
        docs,
        tokenizer_path(jobs.PACKING_TOKENIZER),
        jobs.SEQUENCE_TOKENS,
        jobs.SEPARATOR_ID,
    )
    return pack_chunks(chunks, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scans", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is saved in ``output_dir``. An interrupted run that is restarted with the same directory
    and input files resumes after the last completed stage.
    """
    writer = OutputWriter(spark, "corpus_pipeline", output_dir)
    docs = read_table(spark, sf_dir, "documents")
    fingerprints = (
        [fingerprint_table(spark, sf_dir, table) for table in ("documents", "labels")]
        if output_dir
        else None
    )
    for name, stage in STAGES:
        docs = writer.stage(name, partial(stage, spark, docs, sf_dir), fingerprints)
    return docs
