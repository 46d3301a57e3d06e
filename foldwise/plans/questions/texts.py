"""Text cleaning, tokenization and word embeddings for questions."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    lower,
    trim,
)

from foldwise.functions import text
from foldwise.functions.columns import ColumnLike
from foldwise.operators.encoders.base import fit_encoders
from foldwise.operators.encoders.vocabulary import TokenIndexer
from foldwise.operators.joins import join_lookup, semi_join
from foldwise.plans import job
from foldwise.sources.delimited import read_csv, read_word_vectors
from foldwise.sources.outputs import OutputWriter
from foldwise.sources.tables import read_table, get_table_schema, ensure_min_partitions
from foldwise.storage import store

TABLE = "question_pairs"
ID = "pair_id"
MAX_WORDS = 200_000
SEQUENCE_LENGTH = 30

# Listed individually because the JVM matches an explicit character class several times faster than a mix of ranges.
ALLOWED_CHARACTERS = string.ascii_lowercase + string.digits + "^,!./'+-=: "

# (pattern, replacement) rules for lowercase English questions, applied in order:
# disallowed characters, contractions, punctuation, the "k" thousands suffix, and phrases split by punctuation.
CLEANING_RULES = (
    (re.compile(f"[^{re.escape(ALLOWED_CHARACTERS)}]"), " "),
    ("what's", "what is "),
    ("'s", " "),
    ("'ve", " have "),
    ("can't", "cannot "),
    ("n't", " not "),
    ("i'm", "i am "),
    ("'re", " are "),
    ("'d", " would "),
    ("'ll", " will "),
    *[(char, " ") for char in ",./'"],
    *[(char, f" {char} ") for char in "!^+-=:"],
    (re.compile("k(?<=[0-9]k)"), "000"),
    (" e g ", " eg "),
    (" b g ", " bg "),
    (" u s ", " american "),
    (" 9 11 ", "911"),
    ("e - mail", "email"),
    ("j k", "jk"),
    (re.compile("  +"), " "),
)


def read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def clean_question(question: ColumnLike, stop_words: Sequence[str] = ()) -> Column:
    """Lowercase the question, remove ``stop_words`` and apply ``CLEANING_RULES``. Null becomes an empty string."""
    filtered_text = array_join(
        text.remove_stop_words(text.words(lower(question)), stop_words), " "
    )
    return coalesce(
        trim(text.apply_replacements(filtered_text, CLEANING_RULES)), lit("")
    )


def tokenize(pairs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Tokenize both questions into ``tokens1`` and ``tokens2``, materializing the result so cleaning runs only once."""
    token_cols = [
        text.find_all(clean_question(f"question{side}"), "[a-z0-9]+").alias(
            f"tokens{side}"
        )
        for side in (1, 2)
    ]
    return store(
        ensure_min_partitions(pairs).select(ID, *passthrough_cols, *token_cols)
    )


def build_token_indexer() -> TokenIndexer:
    return TokenIndexer(
        ID, {"tokens1": "ids1", "tokens2": "ids2"}, MAX_WORDS, SEQUENCE_LENGTH
    )


def vocabulary(pairs: DataFrame) -> DataFrame:
    """Return the ``token_id`` and ``occurrences`` of every ``token`` that can appear in an encoded sequence."""
    indexer = build_token_indexer()
    return indexer.in_use(indexer.learn(tokenize(pairs)))


@job
def clean_question_files(
    spark: SparkSession, input_dir: str, stop_words: Sequence[str] = ()
) -> DataFrame:
    """Read raw multiline CSV files of question pairs and normalise the text of both questions."""
    pairs = read_csv(spark, input_dir, get_table_schema(TABLE), multiline=True)
    return pairs.select(
        ID,
        *[
            clean_question(f"question{side}", stop_words).alias(f"clean{side}")
            for side in (1, 2)
        ],
    )


@job
def question_token_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a shared vocabulary, and encode each question as a fixed-length sequence of token ids."""
    writer = OutputWriter(spark, "question_token_sequences", output_dir)
    tokens = tokenize(read_pairs(spark, data_dir))
    return fit_encoders(
        [build_token_indexer()], tokens, keep_in=writer.path("encoders")
    ).transform(tokens)


@job
def build_embedding_table(
    spark: SparkSession,
    data_dir: str,
    vectors_path: str,
    dimensions: int,
    output_dir: str | None = None,
) -> DataFrame:
    """Look up each vocabulary token's embedding in a word-vector text file, defaulting to a zero vector.

    Reports how many tokens are missing from the file.
    """
    writer = OutputWriter(spark, "build_embedding_table", output_dir)
    vocab = vocabulary(read_pairs(spark, data_dir))
    matched_vectors = semi_join(
        read_word_vectors(spark, vectors_path, dimensions), vocab, "token"
    )
    # Deduplicate deterministically in case the file lists a token more than once.
    vectors = matched_vectors.groupBy("token").agg(F.min("vector").alias("vector"))
    zero_vector = array_repeat(lit(0.0).cast("float"), dimensions)
    vector = coalesce("vector", zero_vector).alias("vector")
    has_vector = isnotnull("vector").alias("has_vector")
    embeddings = join_lookup(vocab, vectors, "token").select(
        "token_id", "token", "occurrences", vector, has_vector
    )
    embeddings = writer.table("embeddings", embeddings)
    writer.report(
        "coverage",
        embeddings.agg(
            count("*").alias("n_tokens"),
            count_if(~col("has_vector")).alias("n_without_vector"),
        ),
    )
    return embeddings
