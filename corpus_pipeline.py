"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from softbins.llm import jobs
from softbins.llm.credentials import redact_secrets
from softbins.llm.mixing import mix_sources
from softbins.llm.simhash import drop_near_duplicates
from softbins.session import unique_temp_path
from softbins.sources.versioned import VersionedTable


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Text is scored without truncation, null text is treated as empty, and duplicate rows get the
    same result. If there are no labels, all rows are kept. Other columns pass through unchanged
    regardless of name. Empty input yields empty output.
    """
    return jobs.quality_model(docs, sf_dir).keep(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each group of near-duplicates.

    Text is processed without truncation. Duplicate rows form one group, as do all null and blank
    texts. Other columns pass through unchanged regardless of name. Empty input yields empty output.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fully mask secrets and their linked identifiers, updating ``n_chars`` when the text changes.

    Text is scanned without truncation. All rows are kept, including duplicates, and null text stays
    null. Other columns pass through unchanged regardless of name. Empty input yields empty output.
    """
    return redact_secrets(docs, length="n_chars")


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones using smoothed weights, targeting the input word count.

    Rows are sampled unchanged regardless of text length or column names, and rows with the same ID
    are sampled together. A null source is treated as a separate source. Null text counts as zero
    words, and a source or table with no words yields no rows.
    """
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with digests of the IDs and of the decoded text.

    Text is encoded without truncation, and null or empty text yields no tokens. Duplicate rows are
    kept. Only ``doc_id`` and ``source`` pass through from the input. Empty input yields empty output.
    """
    encoded = jobs.with_token_digests(docs.select("doc_id", "source", "text"))
    return encoded.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "source", "ids"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("secret_scan", mask_secrets),
    ("source_mixing", balance_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output as Parquet under the stage's name.

    Each run adds a version to every stage's table in ``out_dir``. If the previous run was
    interrupted, it is resumed from its last completed stage instead.
    """
    base_dir = out_dir or unique_temp_path(spark, "corpus")
    tables = [VersionedTable(spark, f"{base_dir}/{name}") for name, _ in STAGES]
    version = max(tables[-1].versions(), default=-1) + 1
    docs = jobs.read(spark, sf_dir, "documents")
    for table, (_, stage) in zip(tables, STAGES):
        if table.folder_of(version) is None:
            table.commit(stage(spark, docs, sf_dir), version)
        docs = table.snapshot(version)
    return docs
