"""Queries that run each operator on a full table, given a SparkSession and a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, coalesce, col, length, lit, sha2, size

from oddsmill.llm.exact_dedup import exact_duplicates
from oddsmill.llm.language import identify_languages, train_language_model
from oddsmill.llm.line_dedup import remove_shared_lines
from oddsmill.llm.packing import fill_sequences, pack_sequences
from oddsmill.llm.piece_coding import decode, encode
from oddsmill.llm.pivot_search import quantize, top_k_by_inner_product
from oddsmill.llm.quality import score_quality, train_quality_model
from oddsmill.llm.sampling import is_held_out
from oddsmill.llm.simhash import find_near_duplicate_groups
from oddsmill.llm.suffix_dedup import remove_repeats
from oddsmill.llm.token_counts import count_tokens
from oddsmill.llm.vocabulary import load_vocabulary
from oddsmill.llm.warc import read_warc, write_warc
from oddsmill.session import new_scratch_path

QUALITY_THRESHOLD = 0.7
# Placeholder: WARC records require a date, but the pages table has none.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by SimHash (3-word shingles, Hamming distance up to 3)."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       doc_id = keep_id AS kept,
       sha256(bare) AS text_sha256
FROM (SELECT doc_id, coalesce(text, '') AS whole,
             regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS bare
      FROM documents)
WINDOW best_first AS (PARTITION BY bare ORDER BY length(whole) DESC, doc_id)
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND page_id > original, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
             sha256(coalesce(html, '')) AS payload_digest,
             min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
      FROM pages)
"""


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to a scratch directory and return the records read back."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir, UNKNOWN_CAPTURE_TIME)
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% held-out split."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


TOP_K_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by quantized inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k_by_inner_product(vectors.where(col("vec_id") % 100 == 0), vectors)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality with a model trained without the held-out labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.where(~is_held_out()))
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document and check that its token ids decode to the original text."""
    vocabulary = load_vocabulary(model_path)
    digest = sha2(coalesce("text", lit("")), 256)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", digest.alias("digest")
    )
    encoded = encode(docs, vocabulary, keep=["doc_id", "digest"])
    return decode(encoded, vocabulary, keep=encoded.columns).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (digest == col("digest")).alias("round_trip"),
    )


def pack_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Pack each document's tokens, plus an EOS token, into sequences of the default lengths."""
    counts = count_tokens(docs, load_vocabulary(model_path))
    return pack_sequences(counts.withColumn("n_tokens", col("n_tokens") + 1))


def fill_document_sequences(
    placements: DataFrame,
    docs: DataFrame,
    model_path: str | None = None,
    padding_id: int = -1,
) -> DataFrame:
    """Build the token id sequences that `pack_documents` planned for the same documents."""
    vocabulary = load_vocabulary(model_path)
    ids_with_eos = array_append("ids", vocabulary.processor.eos_id())
    return fill_sequences(
        placements, encode(docs, vocabulary).withColumn("ids", ids_with_eos), padding_id
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Assign each document's tokens to training sequences of 512 to 8,192 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), model_path)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return per-document counts and a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("remainder")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), load_vocabulary(model_path)
    )


DUPLICATE_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, position, line,
           translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
          FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents))
), judged AS (
    SELECT *, length(line_key) >= 20 AND count(DISTINCT doc_id) OVER holders >= 3
              AND doc_id < max(doc_id) OVER holders AS goes
    FROM lines
    WINDOW holders AS (PARTITION BY line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in 3+ documents; return line counts and a digest of the rest."""
    return remove_shared_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )
