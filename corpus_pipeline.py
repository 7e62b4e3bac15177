"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory containing the ``labels`` table. All stages except the last return
the columns of ``documents``.

Texts are never truncated, and empty input produces empty output. Extra columns of any name are
passed through until packing. A null in any column other than ``text`` never causes a row to be
dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.llm import recipes
from ebbline.llm.jaccard import drop_near_duplicates
from ebbline.llm.packing import pack_documents
from ebbline.llm.quality import filter_by_quality
from ebbline.llm.secret_scan import redact_secrets
from ebbline.llm.storage import TempWorkspace, store
from ebbline.llm.tables import read_corpus_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold, including null and blank texts.

    Duplicates are either all kept or all dropped.
    """
    model = recipes.train_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return filter_by_quality(docs, model, recipes.QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the lowest id, per group of near duplicates or duplicate ids.

    Null texts, blank texts and rows without an id are never treated as duplicates.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    redacted_df = redact_secrets(docs, recipes.train_secret_formats(docs))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each language's token share matches its target weight.

    The language is detected from the text. A null or empty text is treated as an average document,
    and identical rows get the same number of copies. If there are no labelled examples, every row
    is kept exactly once.
    """
    return recipes.fit_language_mixture(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).sample(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences.

    Returns one row per chunk, with its token ids and their CRC-32. A null or empty text produces
    one chunk containing only the end-of-document token id.
    """
    chunks_df = pack_documents(docs, recipes.vocabulary(), recipes.SEQUENCE_LENGTH)
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("secrets", mask_secrets),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Each intermediate result is as large as the corpus, so they are deleted when the run ends.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with TempWorkspace(spark, "pipeline") as workspace:
        for _, stage in intermediate_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return store(last_stage(spark, docs, sf_dir), last_name)
